"""Audit of raw landing lines: every rule of the raw-record checker as a DataFrame.

Input is a DataFrame of landing lines ``(file_path, line_no, line)``; each rule
returns its own findings, and :func:`quality_audit` unions them into one
findings table ``(entity, file, record_index, rule, severity, path, value)``.
Files are audited independently and one bad line never stops the others.

Rules:

* ``invalid_json`` / ``not_an_object`` -- lines that are not exactly one JSON
  value, or valid values that are not objects.
* ``negative_value`` -- object members at any depth below 0 (numbers, or strings
  that read as decimal numbers); scalars directly inside arrays are skipped.
* ``schema_mismatch`` -- the top-level key set differs from the file's first record.
* ``null_field``, ``empty_list``, ``negative_measure`` -- top-level members that
  are JSON null, ``[]``, or negative numbers under a measure-like key.
* ``date_wrong_shape``, ``date_invalid``, ``date_valid``, ``date_missing`` -- the
  shape and range of ``{"$date": ms}`` fields, and required dates per entity.
* ``id_wrong_shape``, ``oid_not_string``, ``duplicate_oid`` -- object ids.

Plan notes. The full audit reads the drop once: :func:`line_facts` turns every
line into rows for its own findings and one row with a record's keys and id, all
from one chain of ``explode`` steps. That narrow table is checkpointed; rules that
compare lines with each other work on it alone.

The search for negative values is part of the chain, one step per nesting level
(``max_depth`` of them), and keeps only containers and negative members.
Containers still open after ``max_depth`` levels -- rare -- are finished by a small
exact walker in ``mapInPandas``; only findings and such containers reach Python.
The per-file baseline is an aggregate keyed by file, broadcast back to the records
where it has few rows; adaptive execution splits a file that holds a large share
of all lines otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receiptwise.functions.json import (
    DATE_FIELDS,
    MEASURE_WORDS,
    REQUIRED_DATES,
    entity_of,
    epoch_ms_instant,
    json_text,
    kind_of,
    landing_records,
    number_value,
    numeric_value,
    as_scanned,
)
from receiptwise.functions import walk
from receiptwise.functions.joins import stored_side

# Every rule of the audit, in report order.
RULES = (
    "invalid_json",
    "not_an_object",
    "negative_value",
    "schema_mismatch",
    "null_field",
    "empty_list",
    "negative_measure",
    "date_wrong_shape",
    "date_invalid",
    "date_valid",
    "date_missing",
    "id_wrong_shape",
    "oid_not_string",
    "duplicate_oid",
)

FINDINGS_COLUMNS = ("entity", "file", "record_index", "rule", "severity", "path", "value")

KEYS = ("file_path", "line_no", "entity")


def severity_of(rule: Column) -> Column:
    return F.when(rule == "date_valid", "INFO").otherwise("WARNING")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


# ---------------------------------------------------------------- line level


def ndjson_scan(landing: DataFrame) -> DataFrame:
    """One row per physical line: file_path, line_no, entity, is_valid, is_object."""
    return as_scanned(landing).select("file_path", "line_no", "entity", "is_valid", "is_object")


def load_check(landing: DataFrame) -> DataFrame:
    """Per-file load verdict: lines, invalid lines, first invalid line, status."""
    scanned = as_scanned(landing)
    return scanned.groupBy("file_path", "entity").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("is_valid")).alias("invalid_lines"),
        F.min(F.when(~F.col("is_valid"), F.col("line_no"))).alias("first_invalid_line_no"),
    ).withColumn("status", F.when(F.col("invalid_lines") > 0, "invalid_json").otherwise("ok"))


def quarantine(landing: DataFrame) -> DataFrame:
    """Lines that cannot be loaded as records, with the reason and the original text; also from :func:`line_facts`."""
    if "about" in landing.columns:
        return landing.where(F.col("rule").isin("invalid_json", "not_an_object")).select("file_path", "line_no", F.col("rule").alias("reason"), "line")
    scanned = as_scanned(landing)
    return scanned.where(~F.col("is_object")).select(
        "file_path",
        "line_no",
        F.when(F.col("is_valid"), "not_an_object").otherwise("invalid_json").alias("reason"),
        "line",
    )


# ---------------------------------------------------------------- top-level members


def members(records: DataFrame) -> DataFrame:
    """Top-level members of records: file_path, line_no, entity, field, value (variant), kind."""
    exploded = records.select(*KEYS, F.explode("members").alias("field", "value"))
    return exploded.withColumn("kind", kind_of(F.col("value")))


def field_types(landing: DataFrame) -> DataFrame:
    return members(landing_records(landing)).select("file_path", "line_no", "field", "kind")


def null_fields(landing: DataFrame) -> DataFrame:
    return members(landing_records(landing)).where(F.col("kind") == "null").select(*KEYS, "field")


def _is_empty_list(value: Column) -> Column:
    return F.array_size(value.try_cast("array<variant>")) == 0


def empty_lists(landing: DataFrame) -> DataFrame:
    m = members(landing_records(landing))
    return m.where((F.col("kind") == "list") & _is_empty_list(F.col("value"))).select(*KEYS, "field")


def _measure_key(field: Column) -> Column:
    low = F.lower(field)
    return reduce(lambda a, b: a | b, [low.contains(w) for w in MEASURE_WORDS])


def negative_measures(landing: DataFrame) -> DataFrame:
    m = members(landing_records(landing))
    num = number_value(F.col("value"))
    return m.where((F.col("kind") == "number") & _measure_key(F.col("field")) & (num < 0)).select(
        *KEYS, "field", num.alias("value")
    )


def _date_outcome(value: Column) -> tuple[Column, Column]:
    obj = value.try_cast("map<string,variant>")
    has_date = F.coalesce(F.map_contains_key(obj, F.lit("$date")), F.lit(False))
    instant = epoch_ms_instant(value)
    outcome = (
        F.when(~has_date, "date_wrong_shape").when(instant.isNull(), "date_invalid").otherwise("date_valid")
    )
    return outcome, F.when(outcome == "date_valid", instant)


def date_format_checks(landing: DataFrame, date_fields: tuple[str, ...] = DATE_FIELDS) -> DataFrame:
    """Shape and range of each date field present in a record, with the decoded UTC instant."""
    m = members(landing_records(landing)).where(F.col("field").isin(*date_fields))
    outcome, instant = _date_outcome(F.col("value"))
    return m.select(
        "file_path",
        "line_no",
        "field",
        outcome.alias("outcome"),
        severity_of(outcome).alias("severity"),
        instant.alias("instant"),
    )


def _required_dates(entity: Column, required: dict[str, tuple[str, ...]]) -> Column:
    expr = F.array().cast("array<string>")
    for name, fields in required.items():
        expr = F.when(entity == name, F.array(*[F.lit(f) for f in sorted(fields)])).otherwise(expr)
    return expr


def missing_dates(landing: DataFrame, required: dict[str, tuple[str, ...]] = REQUIRED_DATES) -> DataFrame:
    """Required date fields absent from a record, by entity."""
    r = landing_records(landing)
    absent = F.array_except(_required_dates(F.col("entity"), required), F.map_keys("members"))
    return r.select(*KEYS, F.explode(absent).alias("field"))


def id_type(landing: DataFrame) -> DataFrame:
    """Records whose ``_id`` is not an object with ``$oid`` (id_wrong_shape) or whose $oid is not a string."""
    r = landing_records(landing).where(F.map_contains_key("members", F.lit("_id")))
    oid_value = F.try_variant_get(F.element_at("members", F.lit("_id")), "$['$oid']", "variant")
    oid_kind = kind_of(oid_value)
    rule = F.when(~F.col("has_oid"), "id_wrong_shape").when(oid_kind != "string", "oid_not_string")
    return r.select(*KEYS, rule.alias("rule")).where(F.col("rule").isNotNull())


# ---------------------------------------------------------------- per-file rules


def record_keys(landing: DataFrame) -> DataFrame:
    """What rules across lines need of each record: its sorted top-level keys and its object id."""
    if "about" in landing.columns:
        return landing.where(F.col("about").isNotNull()).select(*KEYS, "about.*")
    if "keys" in landing.columns:
        return landing
    return landing_records(landing).select(*KEYS, _about(F.col("members")).alias("about")).select(*KEYS, "about.*")


def _about(members: Column) -> Column:
    id_object = F.element_at(members, F.lit("_id")).try_cast("map<string,variant>")
    oid = F.element_at(id_object, F.lit("$oid"))
    has_oid = F.coalesce(F.map_contains_key(id_object, F.lit("$oid")), F.lit(False))
    return F.struct(
        F.array_sort(F.map_keys(members)).alias("keys"),
        has_oid.alias("has_oid"),
        F.when(has_oid, json_text(oid)).alias("oid"),
        F.when(has_oid, kind_of(oid) == "string").alias("oid_is_string"),
    )


def baselines(keys: DataFrame) -> DataFrame:
    """Per file: the sorted top-level key set of its record with the smallest line_no, from :func:`record_keys`."""
    return keys.groupBy("file_path").agg(F.min_by("keys", F.col("line_no")).alias("baseline_keys"))


def repeated_ids(keys: DataFrame) -> DataFrame:
    """Object ids that two or more records of a file hold, from :func:`record_keys`."""
    return (
        keys.where("has_oid")
        .groupBy("file_path", "entity", "oid", "oid_is_string")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.min("line_no").alias("first_line_no"))
        .where(F.col("occurrences") > 1)
    )


def duplicate_ids(landing: DataFrame) -> DataFrame:
    """Object ids held by two or more records of the same file."""
    return repeated_ids(record_keys(landing)).drop("entity")


def id_uniqueness(landing: DataFrame) -> DataFrame:
    """Per-file duplicate verdict, for files whose first record carries ``_id``."""
    keys = record_keys(landing).checkpoint(eager=True)
    covered = baselines(keys).where(F.array_contains("baseline_keys", "_id")).select("file_path")
    dups = repeated_ids(keys).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("duplicate_ids"), F.sum("occurrences").cast("bigint").alias("duplicated_records")
    )
    out = covered.join(dups, "file_path", "left")
    return out.select(
        "file_path",
        entity_of(F.col("file_path")).alias("entity"),
        F.coalesce("duplicate_ids", F.lit(0)).cast("bigint").alias("duplicate_ids"),
        F.coalesce("duplicated_records", F.lit(0)).cast("bigint").alias("duplicated_records"),
        (F.coalesce("duplicate_ids", F.lit(0)) > 0).alias("has_duplicates"),
    )


def _drifted(keys: DataFrame) -> DataFrame:
    """Records whose key set differs from their file's baseline, with the keys they lack and add."""
    joined = keys.join(stored_side(baselines(keys)), "file_path")
    missing = F.array_sort(F.array_except("baseline_keys", "keys"))
    extra = F.array_sort(F.array_except("keys", "baseline_keys"))
    return joined.select(*KEYS, missing.alias("missing_keys"), extra.alias("extra_keys")).where(
        (F.array_size("missing_keys") > 0) | (F.array_size("extra_keys") > 0)
    )


def schema_drift(landing: DataFrame) -> DataFrame:
    """Records whose top-level key set differs from the first record of the file."""
    return _drifted(record_keys(landing).checkpoint(eager=True)).drop("entity")


# ---------------------------------------------------------------- nested walk

def _node(path: Column, v: Column, in_array: Column) -> Column:
    """A walk node: its path, its value cast once to object and to array, and whether it may be negative.

    Inside the walk only Spark's cheap double reading is used; it is negative
    for every negative JSON number or numeric string (and for a few strings the
    exact rule rejects, such as "-5d"), so it never misses a candidate. The
    exact test runs once on the candidates after the walk.
    """
    obj = v.try_cast("map<string,variant>")
    arr = v.try_cast("array<variant>")
    open_ = obj.isNotNull() | arr.isNotNull()
    candidate = ~open_ & ~in_array & F.coalesce(F.try_variant_get(v, "$", "double") < 0, F.lit(False))
    return F.struct(
        path.alias("path"),
        obj.alias("obj"),
        arr.alias("arr"),
        F.when(candidate, v).alias("v"),
        open_.alias("open"),
    )


def _children(c: Column) -> Column:
    prefix = c["path"]
    from_obj = F.transform(
        F.map_entries(c["obj"]),
        lambda e: F.struct(
            F.when(prefix.isNull(), e["key"]).otherwise(F.concat(prefix, F.lit("."), e["key"])).alias("path"),
            e["value"].alias("v"),
            F.lit(False).alias("in_array"),
        ),
    )
    from_arr = F.transform(
        c["arr"],
        lambda x, i: F.struct(
            F.concat(prefix, F.lit("["), i.cast("string"), F.lit("]")).alias("path"), x.alias("v"), F.lit(True).alias("in_array")
        ),
    )
    nodes = F.transform(F.coalesce(from_obj, from_arr), lambda k: _node(k["path"], k["v"], k["in_array"]))
    return F.filter(nodes, lambda k: k["open"] | k["v"].isNotNull())


def negative_values_of(records: DataFrame, max_depth: int = 4) -> DataFrame:
    """Negative object members at any depth: file_path, line_no, entity, path, value.

    Records whose text cannot hold a negative value skip the walk. The walk
    unrolls ``max_depth`` levels as ``explode`` steps; containers still open
    after them are finished by an exact walker in ``mapInPandas``.
    """
    root = F.struct(
        F.lit(None).cast("string").alias("path"),
        F.col("members").alias("obj"),
        F.lit(None).cast("array<variant>").alias("arr"),
        F.lit(None).cast("variant").alias("v"),
        F.lit(True).alias("open"),
    )
    # Values cut off a very deep line join its walk as finished nodes.
    cut = F.transform(
        F.coalesce("cut_negatives", F.array().cast("array<struct<path:string,value:double>>")),
        lambda n: F.struct(
            n["path"].alias("path"),
            F.lit(None).cast("map<string,variant>").alias("obj"),
            F.lit(None).cast("array<variant>").alias("arr"),
            n["value"].cast("variant").alias("v"),
            F.lit(False).alias("open"),
        ),
    )
    frontier = records.where(F.col("negative_hint")).select(*KEYS, F.explode(F.concat(F.array(root), cut)).alias("c"))
    for _ in range(max_depth):
        step = F.when(F.col("c.open"), _children(F.col("c"))).otherwise(F.array(F.col("c")))
        frontier = frontier.select(*KEYS, F.explode(step).alias("c"))
    exact = numeric_value(F.col("c.v"))
    final = frontier.select(
        *KEYS,
        F.col("c.path").alias("path"),
        F.when(~F.col("c.open"), exact).alias("value"),
        F.col("c.open").alias("open"),
        F.when(F.col("c.open"), F.coalesce(F.to_json(F.col("c.obj")), F.to_json(F.col("c.arr")))).alias("json"),
    ).where(F.col("open") | (F.col("value") < 0))
    schema = "file_path string, line_no bigint, entity string, path string, value double"
    return final.mapInPandas(walk.finish_open_nodes, schema)


def negative_values(landing: DataFrame, max_depth: int = 4) -> DataFrame:
    return negative_values_of(landing_records(landing), max_depth)


def negative_by_record(landing: DataFrame, max_depth: int = 4) -> DataFrame:
    """Per record: how many negative members and at which paths (sorted), including records with none."""
    facts = as_facts(landing, max_depth)
    found = line_findings(facts).where(F.col("rule") == "negative_value").select(
        F.col("file").alias("file_path"), F.col("record_index").alias("line_no"), "path"
    )
    records = record_keys(facts).select("file_path", "line_no", F.lit(None).cast("string").alias("path"))
    return found.unionByName(records).groupBy("file_path", "line_no").agg(
        F.count("path").alias("negative_count"), F.array_sort(F.collect_list("path")).alias("negative_paths")
    )


# ---------------------------------------------------------------- the full audit


def _findings(df: DataFrame, rule: Column, path: Column, value: Column, index: str = "line_no") -> DataFrame:
    return df.select(
        "entity",
        F.col("file_path").alias("file"),
        F.col(index).cast("bigint").alias("record_index"),
        rule.alias("rule"),
        severity_of(rule).alias("severity"),
        path.cast("string").alias("path"),
        value.cast("string").alias("value"),
    )


# A row on its way through the audit: a finding, a record's keys and id, or a container still to be searched.
FACT = {
    "rule": "string",
    "path": "string",
    "text": "string",
    "about": "struct<keys:array<string>,has_oid:boolean,oid:string,oid_is_string:boolean>",
    "obj": "map<string,variant>",
    "arr": "array<variant>",
    "v": "variant",
    "open": "boolean",
}


def _fact(**given: Column) -> Column:
    return F.struct(*[given.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in FACT.items()])


def _searched(node: Column) -> Column:
    return _fact(**{name: node[name] for name in ("path", "obj", "arr", "v", "open")})


def _member_facts(date_fields: tuple[str, ...]) -> Column:
    """Every finding that the top-level member ``field``, ``value`` of a record can raise, and what to search below it."""
    kind, field, value = F.col("kind"), F.col("field"), F.col("value")
    outcome, instant = _date_outcome(value)
    oid = F.element_at(value.try_cast("map<string,variant>"), F.lit("$oid"))
    has_oid = F.coalesce(F.map_contains_key(value.try_cast("map<string,variant>"), F.lit("$oid")), F.lit(False))
    node = _node(field, value, F.lit(False))
    found = [
        F.when(kind == "null", _fact(rule=F.lit("null_field"), path=field)),
        F.when((kind == "list") & _is_empty_list(value), _fact(rule=F.lit("empty_list"), path=field)),
        F.when((kind == "number") & _measure_key(field) & (number_value(value) < 0), _fact(rule=F.lit("negative_measure"), path=field)),
        F.when(
            field.isin(*date_fields),
            _fact(rule=outcome, path=field, text=F.when(outcome == "date_valid", F.date_format(instant, "yyyy-MM-dd HH:mm:ss.SSS"))),
        ),
        F.when((field == "_id") & ~has_oid, _fact(rule=F.lit("id_wrong_shape"), path=field)),
        F.when((field == "_id") & has_oid & (kind_of(oid) != "string"), _fact(rule=F.lit("oid_not_string"), path=field)),
        F.when(F.col("negative_hint") & (node["open"] | node["v"].isNotNull()), _searched(node)),
    ]
    return F.filter(F.array(*found), lambda x: x.isNotNull())


def line_facts(
    landing: DataFrame,
    max_depth: int = 4,
    date_fields: tuple[str, ...] = DATE_FIELDS,
    required: dict[str, tuple[str, ...]] = REQUIRED_DATES,
) -> DataFrame:
    """All that the audit needs of a drop, from one pass over its lines.

    One row per finding that depends on its own line only (``rule``, ``path``, ``value``), one per
    record for the rules across lines (``about``), and one per container nested deeper than
    ``max_depth`` (``json``). Lines that are not records keep their text in ``line``.
    """
    # First the record itself (no field), then each of its members.
    members = F.coalesce(F.map_entries("members"), F.array().cast("array<struct<key:string,value:variant>>"))
    cut = F.transform("cut_negatives", lambda n: _fact(rule=F.lit("negative_value"), path=n["path"], text=n["value"]))
    absent = F.array_except(_required_dates(F.col("entity"), required), F.map_keys("members"))
    whole = F.when(
        F.col("is_object"),
        F.concat(
            F.array(_fact(about=_about(F.col("members")))),
            F.transform(absent, lambda field: _fact(rule=F.lit("date_missing"), path=field)),
            F.coalesce(cut, F.array().cast(cut_type())),
        ),
    ).otherwise(F.array(_fact(rule=F.when(F.col("is_valid"), "not_an_object").otherwise("invalid_json"))))
    units = F.concat(
        F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("variant").alias("value"), whole.alias("whole"))),
        F.transform(members, lambda m: F.struct(m["key"].alias("field"), m["value"].alias("value"), F.lit(None).cast(cut_type()).alias("whole"))),
    )
    each = as_scanned(landing).select(*KEYS, "line", "negative_hint", F.inline(units)).withColumn("kind", kind_of(F.col("value")))
    facts = each.select(*KEYS, "line", F.explode(F.coalesce("whole", _member_facts(date_fields))).alias("c"))
    for _ in range(max_depth - 1):
        deeper = F.transform(_children(F.col("c")), _searched)
        facts = facts.select(*KEYS, "line", F.explode(F.when(F.col("c.open"), deeper).otherwise(F.array("c"))).alias("c"))
    is_open = F.coalesce("c.open", F.lit(False))
    number = numeric_value(F.col("c.v"))
    done = facts.select(
        *KEYS,
        "line",
        F.when(number < 0, "negative_value").otherwise(F.col("c.rule")).alias("rule"),
        "c.path",
        F.when(number < 0, number.cast("string")).otherwise(F.col("c.text")).alias("value"),
        "c.about",
        F.when(is_open, F.coalesce(F.to_json("c.obj"), F.to_json("c.arr"))).alias("json"),
    )
    return done.where("rule IS NOT NULL OR about IS NOT NULL OR json IS NOT NULL")


def cut_type() -> str:
    return "array<struct<" + ",".join(f"{name}:{kind}" for name, kind in FACT.items()) + ">>"


def as_facts(landing: DataFrame, *settings) -> DataFrame:
    """Landing lines turned into checkpointed :func:`line_facts`; a table of facts is returned as is."""
    return landing if "about" in landing.columns else line_facts(landing, *settings).checkpoint(eager=True)


def line_findings(facts: DataFrame) -> DataFrame:
    """Every finding that depends on its own line only (all rules but schema_mismatch and duplicate_oid)."""
    deep = facts.where(F.col("json").isNotNull()).select(*KEYS, "path", F.lit(None).cast("double").alias("value"), F.lit(True).alias("open"), "json")
    finished = deep.mapInPandas(walk.finish_open_nodes, "file_path string, line_no bigint, entity string, path string, value double")
    return _findings(facts.where(F.col("rule").isNotNull()), F.col("rule"), F.col("path"), F.col("value")).unionByName(
        _findings(finished, F.lit("negative_value"), F.col("path"), F.col("value"))
    )


def cross_line_findings(keys: DataFrame) -> DataFrame:
    """schema_mismatch and duplicate_oid findings from a record-keys table (see :func:`record_keys`).

    Both depend on other lines of the same file: the baseline is the record with
    the smallest line_no, and duplicates are counted over the whole file.
    """
    null_str = F.lit(None).cast("string")
    covered = baselines(keys).where(F.array_contains("baseline_keys", "_id")).select("file_path")
    dups = repeated_ids(keys).join(covered, "file_path", "left_semi")
    return _findings(_drifted(keys), F.lit("schema_mismatch"), null_str, null_str).unionByName(
        _findings(dups, F.lit("duplicate_oid"), F.lit("_id.$oid"), F.col("oid"), index="first_line_no")
    )


def quality_audit(
    landing: DataFrame,
    max_depth: int = 4,
    date_fields: tuple[str, ...] = DATE_FIELDS,
    required: dict[str, tuple[str, ...]] = REQUIRED_DATES,
) -> DataFrame:
    """Every finding of every rule for every landing file, in one findings table."""
    facts = as_facts(landing, max_depth, date_fields, required)
    return line_findings(facts).unionByName(cross_line_findings(record_keys(facts))).select(*FINDINGS_COLUMNS)


def findings_report(landing: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """Findings per (entity, rule) for every entity in the drop and every rule, zeros included."""
    if findings is None:
        landing = as_facts(landing)
        findings = quality_audit(landing)
    entities = landing.select(entity_of(F.col("file_path")).alias("entity")).distinct()
    grid = entities.select("entity", F.explode(F.array(*[F.lit(r) for r in RULES])).alias("rule"))
    counts = findings.groupBy("entity", "rule").agg(
        F.count(F.lit(1)).alias("findings"), F.countDistinct("file").alias("files")
    )
    out = grid.join(counts, ["entity", "rule"], "left")
    return out.select(
        "entity",
        "rule",
        severity_of(F.col("rule")).alias("severity"),
        F.coalesce("findings", F.lit(0)).cast("bigint").alias("findings"),
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
    )


def audit_entities(landing: DataFrame, findings: DataFrame | None = None,
                   required: dict[str, tuple[str, ...]] = REQUIRED_DATES) -> DataFrame:
    """Per file: entity, records, baseline keys, required dates and number of findings."""
    facts = as_facts(landing)
    findings = findings if findings is not None else quality_audit(facts)
    # Every line has a fact, so files without any record are here too.
    files = facts.groupBy("file_path").agg(
        F.count("about").alias("records"), F.min_by("about.keys", F.when(F.col("about").isNotNull(), F.col("line_no"))).alias("baseline_keys")
    )
    counts = findings.groupBy(F.col("file").alias("file_path")).agg(F.count(F.lit(1)).alias("findings"))
    out = files.join(counts, "file_path", "left")
    entity = entity_of(F.col("file_path"))
    return out.select(
        "file_path",
        entity.alias("entity"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("baseline_keys", F.array().cast("array<string>")).alias("baseline_keys"),
        _required_dates(entity, required).alias("required_dates"),
        F.coalesce("findings", F.lit(0)).cast("bigint").alias("findings"),
    )


def key_profile(landing: DataFrame) -> DataFrame:
    """For each entity, every top-level key with the number of records per JSON kind."""
    m = members(landing_records(landing))
    kinds = {"nulls": "null", "strings": "string", "numbers": "number", "booleans": "boolean", "lists": "list", "objects": "object"}
    return m.groupBy("entity", "field").agg(
        F.count(F.lit(1)).alias("records"), *[F.count_if(F.col("kind") == k).alias(name) for name, k in kinds.items()]
    )
