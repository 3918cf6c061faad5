"""Operators for preparing language-model training data: fingerprints,
near-duplicate joins, quality and toxicity scores, language, secrets, source
mixing, archives and tokenization. Each module holds one operator; the
queries in `queries` apply them to a folder of tables."""
