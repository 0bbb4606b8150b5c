"""The feed catalog: the source dimension of every compile.

A catalog is an ordered JSON array of feed entries.  An entry's id is its position; ``name`` and
``url`` are required; ``nsfw`` must be a JSON boolean when given and defaults to false;
``preserve`` (exempt from stale purges) defaults to false.  A feed is *general* when it is not
NSFW.  When a name appears twice, the entry with the larger id wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CATALOG_COLUMNS = ("source_id", "source_name", "url", "nsfw", "preserve", "is_general")


def catalog_from_sources(feed_sources: DataFrame) -> DataFrame:
    """One row per distinct feed name from a loaded catalog table; the largest id wins.

    Columns: source_id BIGINT, source_name, url, nsfw, preserve, is_general, maintainer_name,
    maintainer_url.  A plain aggregate with ``max_by`` keeps it a partial/final hash aggregate.
    """
    winner = F.max_by(
        F.struct(
            F.col("source_id").cast("bigint").alias("source_id"),
            "url",
            "nsfw",
            "preserve",
            "maintainer_name",
            "maintainer_url",
        ),
        F.col("source_id"),
    )
    w = feed_sources.groupBy(F.col("name").alias("source_name")).agg(winner.alias("w"))
    nsfw = F.coalesce(F.col("w.nsfw"), F.lit(False))
    return w.select(
        F.col("w.source_id").alias("source_id"),
        "source_name",
        F.col("w.url").alias("url"),
        nsfw.alias("nsfw"),
        F.coalesce(F.col("w.preserve"), F.lit(False)).alias("preserve"),
        (~nsfw).alias("is_general"),
        F.col("w.maintainer_name").alias("maintainer_name"),
        F.col("w.maintainer_url").alias("maintainer_url"),
    )


def catalog_duplicates(feed_sources: DataFrame) -> DataFrame:
    """Names listed more than once, how many copies, which id wins and how many urls they use."""
    return (
        feed_sources.groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.max("source_id").cast("bigint").alias("winning_source_id"),
            F.count_distinct("url").alias("distinct_urls"),
        )
        .filter(F.col("copies") >= 2)
    )


# --- submitted catalog files -------------------------------------------------------------------


def _kind(v: Column) -> Column:
    """The JSON kind of a variant: OBJECT, ARRAY, STRING, BOOLEAN, VOID (null), numbers..."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def _entry_problem(e: Column) -> Column:
    """Why one array element is not an acceptable catalog entry, or NULL when it is."""
    fields = F.try_variant_get(e, "$", "map<string,variant>")
    nsfw_kind = _kind(F.try_variant_get(e, "$.nsfw", "variant"))
    return (
        F.when(fields.isNull(), F.lit("is not an object"))
        .when(~F.map_contains_key(fields, F.lit("name")), F.lit("has no name"))
        .when(~F.map_contains_key(fields, F.lit("url")), F.lit("has no url"))
        .when(
            F.map_contains_key(fields, F.lit("nsfw")) & (nsfw_kind != "BOOLEAN"),
            F.lit("has a non-boolean nsfw"),
        )
    )


def validate_catalog_texts(drafts: DataFrame, id_col: str = "draft_id", body_col: str = "body") -> DataFrame:
    """Accept or reject each catalog text the way a compile accepts its catalog.

    Valid means: the text parses as JSON, the top level is an array, every element is an object
    holding the keys ``name`` and ``url``, and every ``nsfw`` present is a JSON boolean (null is
    not).  ``preserve`` and unknown keys are not checked; an empty array and repeated names are
    accepted.  Output: id, is_valid, entry_count (array length when valid), error (reason or
    NULL), plus the parsed ``doc`` variant for later stages.

    An object may repeat a key; its last value counts.  Spark decides that by a session setting,
    which this function turns on.
    """
    drafts.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    doc = F.try_parse_json(F.col(body_col))
    items = F.try_variant_get(F.col("doc"), "$", "array<variant>")
    problems = F.transform(
        F.col("items"),
        lambda e, i: F.when(
            _entry_problem(e).isNotNull(),
            F.concat(F.lit("entry "), i.cast("string"), F.lit(" "), _entry_problem(e)),
        ),
    )
    first_problem = F.try_element_at(F.array_compact(problems), F.lit(1))
    parsed = drafts.select(F.col(id_col), doc.alias("doc")).withColumn("items", items)
    error = (
        F.when(F.col("doc").isNull(), F.lit("not valid JSON"))
        .when(F.col("items").isNull(), F.lit("top level is not an array"))
        .otherwise(first_problem)
    )
    return parsed.select(
        F.col(id_col),
        error.isNull().alias("is_valid"),
        F.when(error.isNull(), F.size("items")).cast("int").alias("entry_count"),
        error.alias("error"),
        "doc",
    )


def _as_text(v: Column) -> Column:
    return F.when(_kind(v) == "STRING", F.variant_get(v, "$", "string")).otherwise(F.to_json(v))


def catalog_entries(validated: DataFrame, id_col: str = "draft_id") -> DataFrame:
    """The entries of every valid catalog text, with positional ids and defaults applied.

    ``name`` and ``url`` are text (a JSON string unquoted, anything else as JSON text); ``nsfw``
    defaults to false; ``preserve`` is true exactly when its JSON value is true.
    """
    items = F.try_variant_get(F.col("doc"), "$", "array<variant>")
    exploded = validated.filter("is_valid").select(F.col(id_col), F.posexplode(items).alias("pos", "e"))
    e = F.col("e")
    name = F.try_variant_get(e, "$.name", "variant")
    url = F.try_variant_get(e, "$.url", "variant")
    preserve = F.try_variant_get(e, "$.preserve", "variant")
    return exploded.select(
        F.col(id_col),
        F.col("pos").cast("int").alias("source_id"),
        _as_text(name).alias("name"),
        _as_text(url).alias("url"),
        F.coalesce(F.try_variant_get(e, "$.nsfw", "boolean"), F.lit(False)).alias("nsfw"),
        F.coalesce((_kind(preserve) == "BOOLEAN") & F.try_variant_get(preserve, "$", "boolean"), F.lit(False)).alias(
            "preserve"
        ),
    )


def read_catalog_file(spark: SparkSession, path: str) -> DataFrame:
    """Load one catalog JSON file as a catalog dimension; an invalid file is an error.

    A name listed more than once keeps its last entry, as in a loaded catalog table.
    """
    text = spark.read.text(path, wholetext=True).select(F.lit(0).alias("draft_id"), F.col("value").alias("body"))
    checked = validate_catalog_texts(text).cache()
    bad = checked.filter(~F.col("is_valid")).select("error").limit(1).collect()
    if bad:
        raise ValueError(f"invalid catalog {path}: {bad[0].error}")
    last = F.max_by(F.struct("source_id", "url", "nsfw", "preserve"), "source_id")
    entries = catalog_entries(checked).groupBy(F.col("name").alias("source_name")).agg(last.alias("e"))
    return entries.select(
        F.col("e.source_id").cast("bigint").alias("source_id"),
        "source_name",
        "e.url",
        "e.nsfw",
        "e.preserve",
        (~F.col("e.nsfw")).alias("is_general"),
    )
