"""Result files: manifest, the cleaned fact table and its diagnostics.

The manifest maps every upload's path to its round (case, heat, sub-heat)
and marks which upload of a path is current. The cleaned table joins the
current uploads to their lines, canonicalises ids and parses money twice
(strictly and currency-aware). The small file-level tables are joined to
the large line table by `file_id`; Spark broadcasts them when their
measured size is under the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions import columns as C

MANIFEST_COLUMNS = ["file_id", "path", "case_name", "heat", "sub_heat", "file_name",
                    "modified", "current", "superseded_by"]

CLEAN_COLUMNS = ["row_id", "file_id", "case_name", "heat", "sub_heat", "raw_trader_id",
                 "trader_id", "team", "first_name", "last_name", "nlv_strict", "nlv_lenient",
                 "exact_header"]

# Header aliases, compared after trimming and lower-casing, in order of preference.
ID_HEADERS = ["traderid", "trader id", "trader_id", "id", "teamid", "team id", "team_id"]
FIRST_NAME_HEADERS = ["firstname", "first name", "first_name"]
LAST_NAME_HEADERS = ["lastname", "last name", "last_name", "surname"]
FULL_NAME_HEADERS = ["tradername", "trader name", "name", "fullname", "full name"]


def manifest_with_headers(files: DataFrame) -> DataFrame:
    """Every upload with its round keys, current flag and header array.

    The newest upload of a path (latest `modified`, then largest `file_id`)
    is current; older ones point at it through `superseded_by`.
    """
    newest_first = Window.partitionBy("path").orderBy(F.col("modified").desc(), F.col("file_id").desc())
    file_name = C.file_name_from_path("path")
    return (files
            .withColumn("case_name", C.case_from_path("path"))
            .withColumn("heat", C.heat_from_path("path"))
            .withColumn("file_name", file_name)
            .withColumn("sub_heat", C.subheat_from_file_name(file_name))
            .withColumn("_newest", F.first("file_id").over(newest_first))
            .withColumn("current", F.col("_newest") == F.col("file_id"))
            .withColumn("superseded_by", F.when(~F.col("current"), F.col("_newest")))
            .drop("_newest"))


def result_manifest(files: DataFrame) -> DataFrame:
    return manifest_with_headers(files).select(*MANIFEST_COLUMNS)


def current_files(files: DataFrame) -> DataFrame:
    """Current uploads only, with the columns line-level jobs need."""
    return (manifest_with_headers(files)
            .where("current")
            .select("file_id", "path", "case_name", "heat", "sub_heat", "header"))


def identified_lines(rows: DataFrame) -> DataFrame:
    """`rows` of any upload that have a trader id, with its canonical form and the team."""
    named = rows.withColumn("trader_id", C.canonical_trader_id("trader_id")).where(F.col("trader_id").isNotNull())
    return named.withColumn("team", C.canonical_team("trader_id"))


def clean_lines(rows: DataFrame, files: DataFrame) -> DataFrame:
    """The cleaned fact table plus the file's `path` and raw `header`, for
    jobs that select files by header or key lines by path."""
    current = current_files(files)
    trader_id = C.canonical_trader_id("trader_id")
    return (rows.join(current, "file_id")
            .select("row_id", "file_id", "path", "source_row", "header", "case_name", "heat",
                    "sub_heat",
                    F.col("trader_id").alias("raw_trader_id"),
                    trader_id.alias("trader_id"),
                    "first_name", "last_name", "nlv")
            .where(F.col("trader_id").isNotNull())
            .withColumn("team", C.canonical_team("trader_id"))
            .withColumn("nlv_strict", C.number_or_zero("nlv"))
            .withColumn("nlv_lenient", C.lenient_number_or_zero("nlv"))
            .withColumn("exact_header", C.has_exact_headers("header", C.EXACT_HEADERS)))


def clean_results(rows: DataFrame, files: DataFrame) -> DataFrame:
    """One row per line of a current upload that has a trader id."""
    return clean_lines(rows, files).select(*CLEAN_COLUMNS)


def has_header(header_col: str, *names: str):
    """True when the header, trimmed and lower-cased, includes any of `names`."""
    norm = C.normalised_headers(header_col)
    cond = F.lit(False)
    for name in names:
        cond = cond | F.array_contains(norm, name)
    return cond


# ---------------------------------------------------------------- per-file reports

def ingest_report(files: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per upload: whether its lines were used, why not, and how many
    lines lack an id or carry unreadable money. Lines are aggregated per file
    before the join, so only one small row per file meets the manifest."""
    no_id = F.regexp_replace(C.remove_invisible("trader_id"), "(?U)\\s+", "")
    per_file = (rows.groupBy("file_id")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.count(F.when(F.col("trader_id").isNull() | (no_id == ""), 1)).alias("lines_without_id"),
                     F.count(F.when(C.unreadable_money("nlv"), 1)).alias("unreadable_money")))
    manifest = manifest_with_headers(files)
    exact = C.has_exact_headers("header", C.EXACT_HEADERS)
    status = (F.when(~F.col("current"), "superseded")
              .when(exact, "loaded")
              .otherwise("skipped_header"))
    missing = F.array_join(F.array_except(F.array(*[F.lit(h) for h in C.EXACT_HEADERS]), F.col("header")), ", ")
    reason = (F.when(~F.col("current"),
                     F.concat(F.lit("replaced by later upload "), F.col("superseded_by").cast("string")))
              .when(exact, F.lit(None).cast("string"))
              .otherwise(F.concat(F.lit("header lacks "), missing)))
    return (manifest.join(per_file, "file_id", "left")
            .select("file_id", "path", status.alias("status"), reason.alias("reason"),
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    F.coalesce("lines_without_id", F.lit(0)).cast("bigint").alias("lines_without_id"),
                    F.coalesce("unreadable_money", F.lit(0)).cast("bigint").alias("unreadable_money")))


def _first_present(norm, header, aliases: list[str]):
    picks = [F.when(F.array_position(norm, a) > 0,
                    F.element_at(header, F.array_position(norm, a).cast("int"))) for a in aliases]
    return F.coalesce(*picks)


def _shortest_containing(norm, header, needles: list[str]):
    """The shortest header whose normalised form contains any needle;
    leftmost on equal length; null when none does."""
    idx = F.sequence(F.lit(1), F.size(header))
    cands = F.filter(
        F.transform(idx, lambda i: F.struct(
            F.length(F.element_at(header, i)).alias("len"), i.alias("pos"),
            F.element_at(header, i).alias("raw"), F.element_at(norm, i).alias("norm"))),
        lambda s: _contains_any(s["norm"], needles))
    return F.when(F.size(cands) > 0, F.array_min(cands)["raw"])


def _contains_any(c, needles: list[str]):
    cond = F.lit(False)
    for n in needles:
        cond = cond | c.contains(n)
    return cond


def header_mapping(files: DataFrame) -> DataFrame:
    """Which header of each file holds the id, the money value, and how the
    file gives names ('split', 'full' or 'none')."""
    norm = C.normalised_headers("header")
    header = F.col("header")
    id_header = F.coalesce(_first_present(norm, header, ID_HEADERS), F.get(header, 0))
    exact_nlv = _first_present(norm, header, ["nlv"])
    value_header = F.coalesce(exact_nlv,
                              _shortest_containing(norm, header, ["nlv"]),
                              _shortest_containing(norm, header, ["pnl", "p&l", "p&nl"]))

    def any_of(names):
        return F.exists(norm, lambda h: h.isin(*names))

    name_mode = (F.when(any_of(FIRST_NAME_HEADERS) & any_of(LAST_NAME_HEADERS), "split")
                 .when(any_of(FULL_NAME_HEADERS), "full")
                 .otherwise("none"))
    return files.select("file_id", id_header.alias("id_header"), value_header.alias("value_header"),
                        name_mode.alias("name_mode"))


# ---------------------------------------------------------------- per-line reports

def _unknown_if_blank(c):
    return F.when(C.is_blank(c), F.lit("Unknown")).otherwise(c)


def resolve_names(lines: DataFrame, name_mode_col: str = "name_mode") -> DataFrame:
    """Replaces first_name/last_name by resolved names: split names trimmed;
    a full name split into its first and last word; blanks 'Unknown'."""
    words = F.split(C.strip_space("first_name"), "(?U)\\s+")
    full = F.col(name_mode_col) == "full"
    first = F.when(full, F.get(words, 0)).otherwise(C.strip_space("first_name"))
    last = F.when(full, F.element_at(words, -1)).otherwise(C.strip_space("last_name"))
    # Both names come from the original columns, so they are set together.
    return lines.withColumns({"first_name": _unknown_if_blank(first), "last_name": _unknown_if_blank(last)})


def trader_names(rows: DataFrame, files: DataFrame) -> DataFrame:
    modes = header_mapping(files).select("file_id", "name_mode")
    return resolve_names(rows.join(modes, "file_id", "left")).select("row_id", "first_name", "last_name")


def unreadable_money(rows: DataFrame) -> DataFrame:
    return (rows.where(C.unreadable_money("nlv"))
            .select("row_id", "file_id", "nlv", C.lenient_number_or_null("nlv").alias("lenient")))


def trader_id_forms(rows: DataFrame) -> DataFrame:
    """Every distinct typed id with what each scoring rule derives from it."""
    raw = F.col("trader_id")
    canonical = F.upper(F.regexp_replace(C.strip_space(C.remove_invisible(raw)), "(?U)\\s*-\\s*", "-"))
    prefix = F.substring_index(canonical, "-", 1)
    return (rows.select("trader_id").where(raw.isNotNull()).distinct()
            .select("trader_id",
                    canonical.alias("canonical"),
                    F.when(prefix == "", "TRADERS").otherwise(prefix).alias("team_canonical"),
                    C.team_prefix(raw).alias("team_prefix"),
                    C.split_team(raw).alias("split_team"),
                    C.split_role(raw).alias("split_role")))


def folder_labels(files: DataFrame) -> DataFrame:
    seg = C.path_segments("path")
    folders = files.select(F.get(seg, 0).alias("case_folder"), F.get(seg, 1).alias("heat_folder")).distinct()
    return folders.select("case_folder", "heat_folder",
                          C.team_case_label("case_folder").alias("team_rule"),
                          C.trader_case_label("case_folder").alias("trader_rule"),
                          C.penalty_case_label("case_folder").alias("penalty_rule"),
                          C.heat_number("heat_folder").alias("heat_number"))


def round_labels(files: DataFrame) -> DataFrame:
    rounds = result_manifest(files).select("case_name", "heat", "sub_heat").distinct()
    return rounds.select("case_name", "heat", "sub_heat",
                         C.heat_label("heat").alias("heat_label"),
                         C.subheat_label("heat", "sub_heat").alias("subheat_label"),
                         C.case_slug("case_name").alias("case_slug"))


def duplicate_trader_lines(results: DataFrame) -> DataFrame:
    return (results.groupBy("file_id", "trader_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("nlv_strict").alias("distinct_values"),
                 F.sum("nlv_strict").alias("total"))
            .where("lines >= 2"))


def field_summary(results: DataFrame) -> DataFrame:
    """Field size per case plus a whole-competition row (case_name null)."""
    per_case = (results.groupBy("case_name")
                .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("file_id").alias("files"),
                     F.countDistinct("team").alias("teams"), F.countDistinct("trader_id").alias("traders"),
                     F.countDistinct("heat").alias("heats"),
                     F.count(F.when(F.col("nlv_strict") == 0, 1)).alias("zero_lines")))
    total = (results.agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("file_id").alias("files"),
                         F.countDistinct("team").alias("teams"), F.countDistinct("trader_id").alias("traders"),
                         F.countDistinct("case_name", "heat").alias("heats"),
                         F.count(F.when(F.col("nlv_strict") == 0, 1)).alias("zero_lines"))
             .select(F.lit(None).cast("string").alias("case_name"), "*"))
    return per_case.unionByName(total)


def case_rosters(results: DataFrame) -> DataFrame:
    in_case = results.groupBy("case_name").agg(F.countDistinct("heat").alias("heats_in_case"))
    played = results.groupBy("case_name", "team").agg(F.countDistinct("heat").alias("heats_played"))
    return (played.join(in_case, "case_name")
            .select("case_name", "team", "heats_in_case", "heats_played",
                    (F.col("heats_in_case") - F.col("heats_played")).alias("heats_missed")))


def name_conflicts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Canonical ids seen with two or more exact (first, last) spellings.
    `lines` are cleaned lines with their raw names; each file's name mode
    (a file-level table) is attached to them, so no line-level join is
    needed."""
    modes = header_mapping(files).select("file_id", "name_mode")
    named = resolve_names(lines.join(modes, "file_id", "left")).select("trader_id", "first_name", "last_name")
    return (named.groupBy("trader_id")
            .agg(F.countDistinct("first_name", "last_name").alias("spellings"),
                 F.count(F.lit(1)).alias("lines"))
            .where("spellings >= 2"))


def team_rosters(results: DataFrame) -> DataFrame:
    role = F.when(F.instr("trader_id", "-") > 0, F.expr("substr(trader_id, instr(trader_id, '-') + 1)"))
    return (results.groupBy("team")
            .agg(F.countDistinct("trader_id").alias("members"),
                 F.array_sort(F.collect_set(role)).alias("roles"),
                 F.countDistinct("case_name").alias("cases"),
                 F.count(F.lit(1)).alias("lines")))


def union_results(*frames: DataFrame) -> DataFrame:
    """Result tables from several sources as one, matched by column name;
    columns a source lacks are null, and repeated rows are kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
