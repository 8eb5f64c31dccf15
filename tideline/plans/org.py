"""Organisation workload: nested JSON documents to flat rows and three
dimensions.

Each document holds a ``location`` object, an ``organizations`` array whose
elements carry a ``departments`` array, and a ``projects`` object whose keys
are project statuses and whose values list project names.  Flattening pairs
every (organisation, department) with every (status, project) of the same
document.  Wrongly shaped parts contribute no pairs.

The batch functions here are shared with the streaming chain in
``tideline.streaming.org_chain``.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import workspace
from tideline.operators import keys, ledger, tables
from tideline.sources import json_docs
from tideline.sources.tables import read_source

CLEAN_COLUMNS = ["country", "state", "city", "name", "type", "department", "project_status", "projects"]
LOCATION_KEY = ["country", "state", "city", "name"]
ORGS_KEY = ["name", "type", "department"]
PROJECTS_KEY = ["project_status", "projects"]


def raw_rows(elements: DataFrame, object_location: bool = False) -> DataFrame:
    """Raw rows of parsed elements: three nested parts as variants plus lineage.

    ``elements`` has ``doc`` (variant or NULL), ``filename``, ``modified_date``
    and ``file_row_num``; elements that are not JSON objects are dropped.
    With ``object_location`` a location that is not an object reads NULL.
    """
    docs = elements.where(F.col("doc").isNotNull())
    location = json_docs.field(F.col("doc"), "location", "variant")
    if object_location:
        is_object = F.try_variant_get(location, "$", "map<string,variant>").isNotNull()
        location = F.when(is_object, location)
    return docs.select(
        location.alias("location"),
        json_docs.field(F.col("doc"), "organizations", "variant").alias("organizations"),
        json_docs.field(F.col("doc"), "projects", "variant").alias("projects"),
        "filename",
        "modified_date",
        "file_row_num",
    )


def elements_of_table(docs: DataFrame) -> DataFrame:
    """Elements of ``org_docs``-shaped rows with null-token leaves made JSON null."""
    return docs.select(
        json_docs.parse_object(json_docs.null_token_leaves(F.col("doc"))).alias("doc"),
        F.col("file_name").alias("filename"),
        F.col("file_modified").alias("modified_date"),
        (F.col("doc_index") + 1).cast("bigint").alias("file_row_num"),
    )


def _text(v: Column, path: str = "$") -> Column:
    return F.try_variant_get(v, path, "string")


def flatten(raw: DataFrame, carry: list[str] = ()) -> DataFrame:
    """One clean row per (organisation, department) x (status, project) of each
    document.  Parent columns are dropped between the generators so the
    product carries only what the next step needs; ``carry`` columns of the
    raw row pass through to every clean row."""
    carry = list(carry)
    orgs = raw.select(
        *carry,
        _text(F.col("location"), "$.country").alias("country"),
        _text(F.col("location"), "$.state").alias("state"),
        _text(F.col("location"), "$.city").alias("city"),
        F.explode(F.try_variant_get(F.col("organizations"), "$", "array<variant>")).alias("o"),
        "projects",
    )
    depts = orgs.select(
        *carry, "country", "state", "city",
        _text(F.col("o"), "$.name").alias("name"),
        _text(F.col("o"), "$.type").alias("type"),
        F.explode(F.try_variant_get(F.col("o"), "$.departments", "array<variant>")).alias("d"),
        "projects",
    ).select(*carry, *CLEAN_COLUMNS[:5], _text(F.col("d")).alias("department"), "projects")
    statuses = depts.select(
        *carry,
        *CLEAN_COLUMNS[:6],
        F.explode(F.try_variant_get(F.col("projects"), "$", "map<string,variant>")).alias("project_status", "pv"),
    )
    return statuses.select(
        *carry,
        *CLEAN_COLUMNS[:7],
        F.explode(F.try_variant_get(F.col("pv"), "$", "array<variant>")).alias("p"),
    ).select(*carry, *CLEAN_COLUMNS[:7], _text(F.col("p")).alias("projects"))


def clean_of_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean rows of every document of the raw ``org_docs`` table, in one batch."""
    return flatten(raw_rows(elements_of_table(read_source(spark, source_dir, "org_docs"))))


# ------------------------------------------------------------ dimensions


def location_rows(clean: DataFrame) -> DataFrame:
    """Distinct locations with all four required values present."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in LOCATION_KEY])
    return clean.where(present).select(*LOCATION_KEY).distinct()


def location_violations(clean: DataFrame) -> DataFrame:
    """Clean rows that cannot enter the location dimension, grouped by their
    four values (NULLs equal), with the names of the missing columns."""
    missing_any = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in LOCATION_KEY])
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in LOCATION_KEY])
    return (
        clean.where(missing_any)
        .groupBy(*LOCATION_KEY)
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("missing", missing)
    )


def with_identity(rows: DataFrame, natural: list[str], key: str, start: Column | int = 1) -> DataFrame:
    """Keys start, start+1, ... over distinct rows in natural-key order."""
    return keys.sequence_keys(rows, keys.natural_order(natural), key, start=start)


def append_identity(spark: SparkSession, rows: DataFrame, natural: list[str], key: str, path: str) -> DataFrame:
    """Append ``rows`` to the table at ``path`` with keys continuing after its largest."""
    start: Column | int = 1
    if workspace.exists(spark, path):
        start = keys.next_key_after(tables.read_table(spark, path), key)
    keyed = with_identity(rows, natural, key, start)
    tables.append(keyed, path)
    return tables.read_table(spark, path)


def load_location(spark: SparkSession, clean: DataFrame, run: str) -> DataFrame:
    """Append the batch's distinct complete locations; set violations aside."""
    tables.append(location_violations(clean), workspace.table_path(run, "location_violations"))
    table = append_identity(spark, location_rows(clean), LOCATION_KEY, "loc_id", workspace.table_path(run, "location"))
    return table.select("loc_id", *LOCATION_KEY)


def load_orgs(spark: SparkSession, clean: DataFrame, run: str) -> DataFrame:
    rows = clean.select(*ORGS_KEY).distinct()
    table = append_identity(spark, rows, ORGS_KEY, "org_id", workspace.table_path(run, "orgs"))
    return table.select("org_id", "name", "type", F.col("department").alias("departments"))


def load_projects(spark: SparkSession, clean: DataFrame, run: str) -> DataFrame:
    rows = clean.select(*PROJECTS_KEY).distinct()
    table = append_identity(spark, rows, PROJECTS_KEY, "proj_id", workspace.table_path(run, "projects"))
    return table.select("proj_id", F.col("project_status").alias("status"), F.col("projects").alias("project"))


def staged_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the landed documents in place: no table written, no stream state."""
    raw = raw_rows(elements_of_table(read_source(spark, source_dir, "org_docs")), object_location=True)
    return raw.select(
        "location", "organizations", "projects", "filename",
        F.col("modified_date").alias("file_last_modified"),
        F.col("file_row_num").alias("file_row_number"),
    )


def org_dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """The location dimension from all clean rows taken as one batch."""
    run = workspace.new_run_dir(spark, "org_dim_location")
    return load_location(spark, clean_of_source(spark, source_dir), run)


def org_dim_orgs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The organisation dimension from all clean rows taken as one batch."""
    run = workspace.new_run_dir(spark, "org_dim_orgs")
    return load_orgs(spark, clean_of_source(spark, source_dir), run)


def org_dim_projects(spark: SparkSession, source_dir: str) -> DataFrame:
    """The project dimension from all clean rows taken as one batch."""
    run = workspace.new_run_dir(spark, "org_dim_projects")
    return load_projects(spark, clean_of_source(spark, source_dir), run)


def org_projects_per_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of distinct projects per status, as the project dimension has them."""
    projects = org_dim_projects(spark, source_dir)
    return projects.groupBy("status").agg(F.countDistinct("project").alias("projects"))


def org_location_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean rows kept out of the location dimension by a NULL required value."""
    run = workspace.new_run_dir(spark, "org_location_violations")
    path = workspace.table_path(run, "location_violations")
    return tables.overwrite(location_violations(clean_of_source(spark, source_dir)), path)


def distinct_departments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The departments loaded so far into the organisation dimension."""
    return org_dim_orgs(spark, source_dir).select("departments").distinct()


def append_batch(rows: DataFrame, natural: list[str], key: str, path: str, batch: str) -> bool:
    """Append the distinct ``rows`` of a batch to the table at ``path``, with keys
    that follow its largest.  False, and nothing changes, if the batch is there.

    The batch's range of keys is recorded before its rows are written, so a batch
    that broke gets the same keys when it runs again.
    """
    spark, ranges = rows.sparkSession, f"{path}_ranges"
    schema = "first bigint, size bigint, load_id string"
    held = spark.read.schema(schema).parquet(ranges).collect() if workspace.exists(spark, ranges) else []
    own = next((r for r in held if r.load_id == batch), None)
    if own is None:
        first = max((r["first"] + r["size"] for r in held), default=1)
        ledger.commit(spark.createDataFrame([(first, rows.count())], "first bigint, size bigint"), ranges, batch)
    elif workspace.exists(spark, f"{path}/batch={batch}"):
        return False
    else:
        first = own["first"]
    incoming = f"{path}/_incoming-{batch}-{uuid.uuid4().hex[:8]}"
    with_identity(rows, natural, key, first).write.parquet(incoming)
    if not workspace.rename(spark, incoming, f"{path}/batch={batch}"):
        raise RuntimeError(f"could not add batch {batch}")
    return True


def identity_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Locations appended in monthly landing batches with continuing keys.

    The documents are flattened once; each month then appends its own distinct
    locations, oldest month first.
    """
    run = workspace.new_run_dir(spark, "identity_append")
    elements = elements_of_table(read_source(spark, source_dir, "org_docs"))
    raw = raw_rows(elements).withColumn("batch", F.date_format("modified_date", "yyyy-MM"))
    clean = flatten(raw, ["batch"])
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in LOCATION_KEY])
    clean.where(present).select("batch", *LOCATION_KEY).distinct().write.partitionBy("batch").parquet(f"{run}/monthly")
    monthly = spark.read.schema(f"{', '.join(f'{c} string' for c in LOCATION_KEY)}, batch string").parquet(f"{run}/monthly")
    path = workspace.table_path(run, "location")
    for month in monthly.select("batch").distinct().orderBy("batch").collect():
        append_batch(monthly.filter(F.col("batch") == month.batch).drop("batch"), LOCATION_KEY, "loc_id", path, month.batch)
    schema = f"{', '.join(f'{c} string' for c in LOCATION_KEY)}, loc_id bigint, batch string"
    return spark.read.schema(schema).parquet(path).select("batch", *LOCATION_KEY, "loc_id")


def truncate_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill the per-batch buffer with clean rows, truncate it, read it back."""
    run = workspace.new_run_dir(spark, "truncate_table")
    path = workspace.table_path(run, "clean_tbl_history")
    tables.overwrite(clean_of_source(spark, source_dir), path)
    return tables.truncate(spark, path)


# Expected results as SQL (DuckDB over the raw tables) for the batch organisation jobs.
# Null tokens are applied to the extracted text, which is equivalent to
# turning string leaves into JSON null before flattening.

ORG_CLEAN_CTE = r"""
d AS (
  SELECT file_name, doc_index, file_modified, doc::JSON AS j FROM org_docs
  WHERE json_valid(doc) AND ltrim(doc) LIKE '{%'),
o AS (
  SELECT file_name, file_modified, j,
    unnest(CASE WHEN json_type(j, '$.organizations') = 'ARRAY' THEN json_extract(j, '$.organizations[*]') END) AS org
  FROM d),
od AS (
  SELECT file_name, file_modified, j, org,
    unnest(CASE WHEN json_type(org, '$.departments') = 'ARRAY' THEN json_extract(org, '$.departments[*]') END) AS dept
  FROM o),
ps AS (
  SELECT *, unnest(CASE WHEN json_type(j, '$.projects') = 'OBJECT' THEN json_keys(j, '$.projects') END) AS status
  FROM od),
pv AS (
  SELECT *, json_extract(json_extract(j, '$.projects'), '$."' || status || '"') AS plist FROM ps),
pp AS (
  SELECT *, unnest(CASE WHEN json_type(plist) = 'ARRAY' THEN json_extract(plist, '$[*]') END) AS proj FROM pv),
clean AS (
  SELECT
    CASE WHEN json_extract_string(j, '$.location.country') IN ('', 'null', '\n') THEN NULL ELSE json_extract_string(j, '$.location.country') END AS country,
    CASE WHEN json_extract_string(j, '$.location.state') IN ('', 'null', '\n') THEN NULL ELSE json_extract_string(j, '$.location.state') END AS state,
    CASE WHEN json_extract_string(j, '$.location.city') IN ('', 'null', '\n') THEN NULL ELSE json_extract_string(j, '$.location.city') END AS city,
    CASE WHEN json_extract_string(org, '$.name') IN ('', 'null', '\n') THEN NULL ELSE json_extract_string(org, '$.name') END AS name,
    CASE WHEN json_extract_string(org, '$.type') IN ('', 'null', '\n') THEN NULL ELSE json_extract_string(org, '$.type') END AS type,
    CASE WHEN json_extract_string(dept, '$') IN ('', 'null', '\n') THEN NULL ELSE json_extract_string(dept, '$') END AS department,
    status AS project_status,
    CASE WHEN json_extract_string(proj, '$') IN ('', 'null', '\n') THEN NULL ELSE json_extract_string(proj, '$') END AS projects,
    file_modified
  FROM pp)
"""

ORG_CLEAN_FLATTEN_SQL = (
    "WITH " + ORG_CLEAN_CTE
    + " SELECT country, state, city, name, type, department, project_status, projects FROM clean"
)

ORG_DIM_LOCATION_SQL = (
    "WITH " + ORG_CLEAN_CTE + """
SELECT row_number() OVER (ORDER BY country, state, city, name)::BIGINT AS loc_id, country, state, city, name
FROM (SELECT DISTINCT country, state, city, name FROM clean
      WHERE country IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL AND name IS NOT NULL)"""
)

ORG_DIM_ORGS_SQL = (
    "WITH " + ORG_CLEAN_CTE + """
SELECT row_number() OVER (ORDER BY name ASC NULLS LAST, type ASC NULLS LAST, department ASC NULLS LAST)::BIGINT AS org_id,
       name, type, department AS departments
FROM (SELECT DISTINCT name, type, department FROM clean)"""
)

ORG_DIM_PROJECTS_SQL = (
    "WITH " + ORG_CLEAN_CTE + """
SELECT row_number() OVER (ORDER BY project_status ASC NULLS LAST, projects ASC NULLS LAST)::BIGINT AS proj_id,
       project_status AS status, projects AS project
FROM (SELECT DISTINCT project_status, projects FROM clean)"""
)

ORG_LOCATION_VIOLATIONS_SQL = (
    "WITH " + ORG_CLEAN_CTE + """
SELECT country, state, city, name, count(*)::BIGINT AS rows,
  concat_ws(',', CASE WHEN country IS NULL THEN 'country' END, CASE WHEN state IS NULL THEN 'state' END,
            CASE WHEN city IS NULL THEN 'city' END, CASE WHEN name IS NULL THEN 'name' END) AS missing
FROM clean WHERE country IS NULL OR state IS NULL OR city IS NULL OR name IS NULL
GROUP BY country, state, city, name"""
)

DISTINCT_DEPARTMENTS_SQL = "WITH " + ORG_CLEAN_CTE + " SELECT DISTINCT department AS departments FROM clean"

IDENTITY_APPEND_SQL = (
    "WITH " + ORG_CLEAN_CTE + """
SELECT batch, country, state, city, name,
  row_number() OVER (ORDER BY batch, country, state, city, name)::BIGINT AS loc_id
FROM (SELECT DISTINCT strftime(file_modified, '%Y-%m') AS batch, country, state, city, name FROM clean
      WHERE country IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL AND name IS NOT NULL)"""
)

TRUNCATE_TABLE_SQL = (
    "WITH " + ORG_CLEAN_CTE
    + " SELECT country, state, city, name, type, department, project_status, projects FROM clean WHERE false"
)

ORG_PROJECTS_PER_STATUS_SQL = (
    "WITH " + ORG_CLEAN_CTE
    + " SELECT project_status AS status, count(DISTINCT projects) AS projects FROM clean GROUP BY ALL"
)
