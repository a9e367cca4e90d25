"""Validation of forecast submissions given as numbered text lines.

A submission is a ';'-separated text file: line 0 is the header
``semana;pdv;produto;quantidade``, later lines are data.  Input rows are
``(submission_id, line_no, line)``, so one table can hold any number of
files of any size.

Checks, in order, with their violation counts:

1. ``header`` - line 0 is exactly the expected header (0 or 1).  When it fails,
   checks 2-6 are not evaluated (null).
2. ``integers`` - data lines without exactly four fields, or with a non-blank
   field that is not an integer.
3. ``nulls`` - data lines with an empty field.
4. ``step_range`` - integer ``semana`` outside ``1..max_weeks``.
5. ``sign`` - integer ``quantidade`` below 0.
6. ``duplicate_keys`` - over lines whose first three fields are integers, the
   sum over each ``(semana, pdv, produto)`` (compared as numbers) of copies - 1.

A submission passes when every check has 0 violations; a header-only file
passes.  Coverage of series or steps is not checked here.

All per-submission figures come from ``groupBy`` aggregations that combine
partially on each task, so a submission holding a large share of all lines is
spread over many tasks.  The duplicate count groups by the full forecast key.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.text import is_blank, parse_integer

HEADER_FIELDS = ["semana", "pdv", "produto", "quantidade"]
HEADER = ";".join(HEADER_FIELDS)
SEPARATOR = ";"
CHECKS = ["header", "integers", "nulls", "step_range", "sign", "duplicate_keys"]
# The checks of single lines, with the flag that marks a violation.
LINE_CHECKS = {"integers": "bad_integer", "nulls": "has_empty", "step_range": "bad_step", "sign": "bad_sign"}
MAX_WEEKS = 4
BYTE_ORDER_MARK = 3
SAMPLE_SIZE = 5
SAMPLE_SEED = 42


def _blank_field(sep: str) -> str:
    """Pattern of a field that is empty or only white space, anywhere on a line."""
    s = re.escape(sep)
    return rf"(^|{s})\s*({s}|$)"


def _field(fields: Column, position: int) -> Column:
    return F.try_element_at(fields, F.lit(position))


def parse_lines(lines: DataFrame, max_weeks: int = MAX_WEEKS, sep: str = SEPARATOR) -> DataFrame:
    """Every line (header included) with its fields parsed in the expected order and per-check flags.

    Written with plain column expressions (no per-field lambdas), so the whole
    projection runs in generated code: a line with other than four fields is
    already an integer violation, so only the first four fields need parsing,
    and a blank field anywhere is found by one pattern on the line.  A line of
    four integers, as nearly all are, needs neither that pattern nor a look at its texts.
    """
    data = lines.select("submission_id", "line_no", "line",
                        F.split(F.col("line"), re.escape(sep), -1).alias("fields"))
    raw = {name: _field(F.col("fields"), i + 1) for i, name in enumerate(HEADER_FIELDS)}
    parsed = data.select(
        "submission_id", "line_no", "line", F.size("fields").alias("n_fields"),
        *[raw[n].alias(f"raw_{n}") for n in HEADER_FIELDS],
        *[parse_integer(raw[n]).alias(n) for n in HEADER_FIELDS])
    bad_field, whole = F.lit(False), F.col("n_fields") == 4
    for n in HEADER_FIELDS:
        bad_field = bad_field | (F.col(n).isNull() & F.col(f"raw_{n}").isNotNull() & ~is_blank(F.col(f"raw_{n}")))
        whole = whole & F.col(n).isNotNull()
    return parsed.select(
        "submission_id", "line_no", "line", *HEADER_FIELDS,
        ((F.col("n_fields") != 4) | bad_field).alias("bad_integer"),
        F.when(whole, False).otherwise(F.col("line").rlike(_blank_field(sep))).alias("has_empty"),
        (F.col("semana").isNotNull() & ~F.col("semana").between(1, max_weeks)).alias("bad_step"),
        (F.col("quantidade").isNotNull() & (F.col("quantidade") < 0)).alias("bad_sign"))


def parsed_lines(lines: DataFrame, max_weeks: int = MAX_WEEKS, sep: str = SEPARATOR) -> DataFrame:
    """Data lines (line 0 is the header) parsed with their per-check flags."""
    return parse_lines(lines.where(F.col("line_no") >= 1), max_weeks, sep).drop("line")


def _count_if(condition: Column) -> Column:
    return F.sum(F.when(condition, 1).otherwise(0)).cast("long")


def line_counts(parsed: DataFrame, sep: str = SEPARATOR) -> DataFrame:
    """One row per submission: header verdict, per-check counts and the profile figures.

    The lines are grouped by forecast key, which finds the repeated ones, and these groups by
    submission, so every line is read and parsed once.
    """
    is_data = F.col("line_no") >= 1
    keys = ["semana", "pdv", "produto"]
    per_key = parsed.groupBy("submission_id", *keys).agg(
        F.max(F.when(F.col("line_no") == 0, F.col("line") == F.lit(sep.join(HEADER_FIELDS)))).alias("header_ok"),
        _count_if(is_data).alias("n"), *[_count_if(is_data & F.col(flag)).alias(name) for name, flag in LINE_CHECKS.items()])
    repeated = F.col("semana").isNotNull() & F.col("pdv").isNotNull() & F.col("produto").isNotNull() & (F.col("n") > 1)
    step = F.when(F.col("n") > 0, F.col("semana"))
    return per_key.groupBy("submission_id").agg(
        F.coalesce(F.max("header_ok"), F.lit(False)).alias("header_ok"), F.sum("n").alias("n_rows"),
        *[F.sum(name).alias(name) for name in LINE_CHECKS],
        F.sum(F.when(repeated, F.col("n") - 1).otherwise(0)).alias("duplicate_keys"),
        F.min(step).alias("min_semana"), F.max(step).alias("max_semana"))


def _after_header(counts: DataFrame) -> DataFrame:
    """The counts with those of the line checks null where the header is wrong."""
    return counts.withColumns({name: F.when(F.col("header_ok"), F.col(name)) for name in CHECKS[1:]})


def submission_figures(lines: DataFrame, max_weeks: int = MAX_WEEKS, sep: str = SEPARATOR) -> DataFrame:
    """One row per submission: header verdict, per-check counts and the profile figures."""
    return _after_header(line_counts(parse_lines(lines, max_weeks, sep), sep)).select(
        "submission_id", "header_ok", "n_rows", *CHECKS[1:], "min_semana", "max_semana")


def delivery_verdicts(files: DataFrame, lines: DataFrame, expected: DataFrame, max_weeks: int = MAX_WEEKS,
                      sep: str = SEPARATOR) -> DataFrame:
    """``(delivery, passed, failed_checks, n_rows)``: each delivery's files judged as one submission.

    ``files`` and ``lines`` are those of ``sources.delimited.delivery_text`` with their ``delivery``;
    ``expected`` names deliveries that must get a row.  Every file starts with the header, and a key
    repeated in another file is a duplicate.  A delivery without files, or with a file that could not
    be read to its end, fails the check ``file`` and counts no rows.  Files of no bytes count as absent.
    """
    # The first line is the header if no line stands before the first header.
    position = F.when(F.col("block_start") == 0, F.col("position"))
    per_file = lines.groupBy("file").agg(
        F.min(position).alias("first"), F.min(F.when(F.col("line") == F.lit(sep.join(HEADER_FIELDS)), position)).alias("header"),
        F.sum("n_bytes").alias("n_bytes"))
    # A byte order mark at the start of a file belongs to no line.
    whole = F.coalesce(F.col("ended"), F.col("n_bytes") >= F.col("length") - BYTE_ORDER_MARK, F.lit(False))
    heads = files.join(per_file, "file", "left").groupBy(F.col("delivery").alias("submission_id")).agg(
        F.bool_and(whole).alias("readable"), F.count(F.lit(1)).alias("n_files"),
        F.bool_and(F.coalesce(F.col("first") == F.col("header"), F.lit(False))).alias("header_ok"))
    texts = lines.select(F.col("delivery").alias("submission_id"), F.lit(1).alias("line_no"), "line")
    counts = line_counts(parse_lines(texts, max_weeks, sep), sep).drop("header_ok")
    # A right header is no data line: as one, it would count once as text that is no integer.
    figures = _after_header(counts.join(heads.where("readable"), "submission_id").withColumns(
        {"n_rows": F.col("n_rows") - F.col("n_files"), "integers": F.col("integers") - F.col("n_files")}))
    judged = verdicts(figures, "n_rows").withColumnRenamed("submission_id", "delivery")
    names = expected.select("delivery").unionByName(files.select("delivery")).distinct()
    return names.join(judged, "delivery", "left").select(
        "delivery", F.coalesce("passed", F.lit(False)).alias("passed"),
        F.coalesce("failed_checks", F.array(F.lit("file"))).alias("failed_checks"),
        F.coalesce("n_rows", F.lit(0).cast("long")).alias("n_rows"))


def check_report(figures: DataFrame) -> DataFrame:
    """``(submission_id, check_order, check_name, violations, passed)``: one row per check."""
    header_violations = F.when(F.col("header_ok"), 0).otherwise(1).cast("long")
    checks = F.array(*[
        F.struct(F.lit(i + 1).alias("check_order"), F.lit(name).alias("check_name"),
                 (header_violations if name == "header" else F.col(name)).alias("violations"))
        for i, name in enumerate(CHECKS)])
    rows = figures.select("submission_id", F.explode(checks).alias("c"))
    return rows.select("submission_id", F.col("c.check_order").cast("int").alias("check_order"),
                       "c.check_name", "c.violations",
                       (F.col("c.violations") == 0).alias("passed"))


def verdicts(figures: DataFrame, *more: str) -> DataFrame:
    """``(submission_id, passed, failed_checks)``: failing check names in check order; then ``more`` columns."""
    failing = [F.when(~F.col("header_ok"), F.lit("header"))] + [
        F.when(F.col(name) > 0, F.lit(name)) for name in CHECKS[1:]]
    failed = F.filter(F.array(*failing), lambda x: x.isNotNull())
    return figures.select("submission_id", (F.size(failed) == 0).alias("passed"),
                          failed.alias("failed_checks"), *more)


def passing(figures: DataFrame) -> DataFrame:
    """Submission ids that pass every check."""
    return verdicts(figures).where("passed").select("submission_id")


def profiles(lines: DataFrame, figures: DataFrame, exact: bool = True) -> DataFrame:
    """Per passing submission: rows, step range and distinct stores and products.

    With ``exact=False`` the distinct counts are HyperLogLog estimates (about 1%
    error), which keeps the aggregation cheap for very large files.
    """
    parsed = parsed_lines(lines)
    if exact:
        distinct = parsed.groupBy("submission_id").agg(
            F.count_distinct("pdv").alias("n_pdv"), F.count_distinct("produto").alias("n_produto"))
    else:
        distinct = parsed.groupBy("submission_id").agg(
            F.approx_count_distinct("pdv", 0.01).alias("n_pdv"),
            F.approx_count_distinct("produto", 0.01).alias("n_produto"))
    ok = figures.join(passing(figures), "submission_id")
    out = ok.join(distinct, "submission_id", "left")
    zero = F.lit(0).cast("long")
    return out.select("submission_id", "n_rows", "min_semana", "max_semana",
                      F.coalesce("n_pdv", zero).alias("n_pdv"), F.coalesce("n_produto", zero).alias("n_produto"))


def samples(lines: DataFrame, figures: DataFrame, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Up to ``size`` distinct data lines of each passing submission, chosen by a seeded hash.

    The choice depends only on the submission id, line number and seed, so it is
    the same whatever the partitioning.  The rank filter runs as a per-task
    group limit before the shuffle, so a huge file sends only ``size`` lines per
    task; the few picked lines are then matched to the passing submissions.
    """
    order = Window.partitionBy("submission_id").orderBy(
        F.xxhash64(F.col("submission_id"), F.col("line_no"), F.lit(seed)), F.col("line_no"))
    ranked = parsed_lines(lines).select("submission_id", "semana", "pdv", "produto", "quantidade",
                                        F.row_number().over(order).alias("pick"))
    picked = ranked.where(F.col("pick") <= size).drop("pick")
    return picked.join(passing(figures), "submission_id", "left_semi")


def duplicate_keys(lines: DataFrame, figures: DataFrame) -> DataFrame:
    """Per submission whose header passes: forecast keys on two or more data lines, with copies."""
    parsed = parsed_lines(lines)
    keyed = parsed.where(F.col("semana").isNotNull() & F.col("pdv").isNotNull() & F.col("produto").isNotNull())
    counted = keyed.groupBy("submission_id", "semana", "pdv", "produto").agg(
        F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    headers_ok = figures.where("header_ok").select("submission_id")
    return counted.join(headers_ok, "submission_id", "left_semi")


def _equals(name: str):
    return lambda h: h == F.lit(name)


def parse_submissions(lines: DataFrame) -> DataFrame:
    """Every data line as typed fields bound by the file's own header, with a ``corrupt`` flag.

    A header naming each expected column exactly once binds fields by its
    positions (other header columns are ignored); otherwise every line of the
    file is corrupt with null values.  A line is corrupt when its field count
    differs from the header's or a bound field is non-blank and not an integer.
    The header table has one row per file and is joined after a size check.
    """
    head_fields = F.split(F.col("line"), SEPARATOR, -1)
    headers = lines.where(F.col("line_no") == 0).select(
        "submission_id", head_fields.alias("hf"))
    # array_position gives 0 for an absent name; null keeps the later lookups safe.
    positions = {name: F.nullif(F.array_position(F.col("hf"), F.lit(name)).cast("int"), F.lit(0))
                 for name in HEADER_FIELDS}
    once = [F.size(F.filter("hf", _equals(name))) == 1 for name in HEADER_FIELDS]
    usable = once[0] & once[1] & once[2] & once[3]
    headers = headers.select(
        "submission_id", F.size("hf").alias("n_header"), usable.alias("usable"),
        *[positions[n].alias(f"p_{n}") for n in HEADER_FIELDS])
    data = lines.where(F.col("line_no") >= 1).select(
        "submission_id", "line_no", F.split(F.col("line"), SEPARATOR, -1).alias("fields"))
    joined = data.join(headers, ["submission_id"], "left")
    usable_col = F.coalesce(F.col("usable"), F.lit(False))
    bound = {n: F.try_element_at(F.col("fields"), F.col(f"p_{n}")) for n in HEADER_FIELDS}
    values = {n: F.when(usable_col, parse_integer(bound[n])) for n in HEADER_FIELDS}
    bad_field = F.lit(False)
    for n in HEADER_FIELDS:
        bad_field = bad_field | (bound[n].isNotNull() & ~is_blank(bound[n]) & parse_integer(bound[n]).isNull())
    corrupt = ~usable_col | (F.size("fields") != F.col("n_header")) | bad_field
    return joined.select("submission_id", "line_no", *[values[n].alias(n) for n in HEADER_FIELDS],
                         corrupt.alias("corrupt"))
