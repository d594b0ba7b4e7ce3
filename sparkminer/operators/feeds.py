"""Nested vulnerability feeds: flatten items into documents, products and index rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Declared nested types of one feed item as the feed delivers it (no inference pass needed).
CVE_STRUCT = (
    "struct<data_type:string, data_format:string, data_version:string, "
    "cve_data_meta:struct<id:string, assigner:string>, "
    "problemtype:struct<problemtype_data:array<struct<description:array<struct<lang:string, value:string>>>>>, "
    "description:struct<description_data:array<struct<lang:string, value:string>>>>"
)
CONFIGURATIONS_STRUCT = (
    "struct<cve_data_version:string, nodes:array<struct<operator:string, "
    "cpe_match:array<struct<vulnerable:boolean, cpe23uri:string, versionendexcluding:string>>>>>"
)
IMPACT_STRUCT = (
    "struct<basemetricv3:struct<cvssv3:struct<version:string, vectorstring:string, attackvector:string, "
    "attackcomplexity:string, privilegesrequired:string, userinteraction:string, scope:string, "
    "confidentialityimpact:string, integrityimpact:string, availabilityimpact:string, basescore:double, "
    "baseseverity:string>, exploitabilityscore:double, impactscore:double>>"
)
# One row per feed item, as stored in a table of items.
CVE_FEED_SCHEMA = (f"feed_name string, cve {CVE_STRUCT}, configurations {CONFIGURATIONS_STRUCT}, "
                   f"impact {IMPACT_STRUCT}, publisheddate string, lastmodifieddate string")
# A whole-file feed document: {"CVE_Items": [item, ...]}.
CVE_FEED_FILE_SCHEMA = (f"CVE_Items array<struct<cve:{CVE_STRUCT}, configurations:{CONFIGURATIONS_STRUCT}, "
                        f"impact:{IMPACT_STRUCT}, publisheddate:string, lastmodifieddate:string>>")

CVSS_FIELDS = ("version", "vectorstring", "attackvector", "attackcomplexity", "privilegesrequired",
               "userinteraction", "scope", "confidentialityimpact", "integrityimpact", "availabilityimpact",
               "basescore", "baseseverity")


def explode_feed(feed: DataFrame, items_col: str = "CVE_Items") -> DataFrame:
    """One row per item of a whole-file feed ``{CVE_Items: [...]}``; item fields become columns."""
    return feed.select(F.explode(items_col).alias("item")).select("item.*")


def joined_description(cve_col: str = "cve"):
    """Description values joined by one space in array order; nulls skipped; none gives ''."""
    vals = F.transform(F.col(f"{cve_col}.description.description_data"), lambda d: d["value"])
    return F.coalesce(F.concat_ws(" ", vals), F.lit(""))


def current_records(items: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """The current row per CVE id: latest lastmodifieddate, then feed name, then smallest description.

    Rows with a null id are dropped; remaining ties prefer present configurations and impact, then the
    earliest publisheddate. Two aggregations pick the row: the smallest description per
    (id, lastmodifieddate, feed_name), then the greatest (lastmodifieddate, feed_name) per id. Both
    combine map-side, so repeated copies of one record collapse before any shuffle instead of
    being sorted together in one task.

    Only the named ``fields`` are carried along with id, dates, feed and description; by default all are.
    """
    rows = items.where(F.col("cve.cve_data_meta.id").isNotNull()).withColumn("id", F.col("cve.cve_data_meta.id")) \
        .withColumn("description", joined_description())
    rest = [c for c in rows.columns if c not in ("id", "lastmodifieddate", "feed_name", "description")
            and (fields is None or c in fields)]
    # Remaining ties prefer rows whose configurations and impact are present, then the earliest publication.
    tie = [F.col("configurations").isNull().alias("_nc"), F.col("impact").isNull().alias("_ni"),
           F.col("publisheddate").alias("_pd")] if rest else []
    first = rows.groupBy("id", "lastmodifieddate", "feed_name").agg(
        F.min(F.struct("description", *tie, *rest)).alias("_r"))
    best = first.groupBy("id").agg(F.max(F.struct("lastmodifieddate", "feed_name", "_r")).alias("_b"))
    return best.select("id", F.col("_b.lastmodifieddate").alias("lastmodifieddate"),
                       F.col("_b.feed_name").alias("feed_name"), "_b._r.*").drop("_nc", "_ni", "_pd")


def feed_descriptions(items: DataFrame) -> DataFrame:
    """``(id, description)``: one text document per current record."""
    return current_records(items, fields=()).select("id", "description")


def feed_products(records: DataFrame, all_nodes: bool = False) -> DataFrame:
    """``(id, product)`` from field 4 (0-based) of each colon-separated CPE name.

    First configuration node only unless ``all_nodes``; duplicates stay; records without matches
    yield nothing; short CPE names give a null product.
    """
    nodes = F.col("configurations.nodes")
    if all_nodes:
        # flatten() is null when any inner list is null, so nodes without matches are skipped first.
        matches = F.flatten(F.filter(F.transform(nodes, lambda n: n["cpe_match"]), lambda m: m.isNotNull()))
    else:
        matches = F.get(nodes, 0)["cpe_match"]
    m = records.select("id", F.explode(matches).alias("m"))
    return m.select("id", F.get(F.split(F.col("m.cpe23uri"), ":", -1), 4).alias("product"))


def distinct_products(products: DataFrame) -> DataFrame:
    return products.select("product").distinct()


def catalogue(items: DataFrame) -> DataFrame:
    """``(id, published, last_modified, base_score, problem_types, records)``: one row per id, from its latest records.

    Records are first combined per id and date, so an id with very many records never gathers in one task.
    Dates that are not ``yyyy-MM-ddTHH:mmZ`` give null.
    """
    kinds = F.transform("cve.problemtype.problemtype_data", lambda p: F.coalesce(F.transform(p["description"], lambda d: d["value"]), F.array()))
    by_date = items.select(F.col("cve.cve_data_meta.id").alias("id"), "lastmodifieddate", "publisheddate",
                           F.col("impact.basemetricv3.cvssv3.basescore").alias("score"),
                           F.array_sort(F.array_distinct(F.array_compact(F.flatten(kinds)))).alias("kinds")) \
        .where("id is not null").groupBy("id", "lastmodifieddate") \
        .agg(F.min("publisheddate").alias("published"), F.max("score").alias("score"), F.collect_set("kinds").alias("kinds"),
             F.count(F.lit(1)).alias("n"))
    latest = by_date.groupBy("id").agg(F.max(F.struct("lastmodifieddate", "published", "score", "kinds")).alias("r"),
                                       F.sum("n").alias("records"))

    def instant(text: str):
        return F.when(F.col(text).rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}Z$"), F.regexp_replace(text, "Z$", ":00Z").try_cast("timestamp"))

    return latest.select("id", instant("r.published").alias("published"), instant("r.lastmodifieddate").alias("last_modified"),
                         F.col("r.score").alias("base_score"),
                         F.array_sort(F.array_distinct(F.flatten("r.kinds"))).alias("problem_types"), "records")


def version_key(version):
    """Sorts dotted versions number by number, a missing number being 0; null for texts of another form."""
    numbers = F.split(F.regexp_replace(version, "([.]0+)+$", ""), "[.]")
    digits = F.transform(numbers, lambda n: F.regexp_replace(n, "^0+", ""))
    return F.when(version.rlike("^[0-9]+([.][0-9]+)*$"), F.transform(digits, lambda n: F.struct(F.length(n).alias("length"), n.alias("digits"))))


def release_exposure(records: DataFrame) -> DataFrame:
    """``(vendor, product, version, vulnerabilities, worst_score)`` for every numbered release that the records name.

    A record applies to a release that it lists as vulnerable, and by a ``*`` version to all releases below its end
    version.  Of one record only the highest end counts for a product, so the releases below it are found by a
    running count over the product's distinct versions, without pairing releases and records.
    """
    nodes = F.filter(F.transform("configurations.nodes", lambda n: n["cpe_match"]), lambda m: m.isNotNull())
    part = F.split("m.cpe23uri", ":", -1)
    found = records.select("id", F.col("impact.basemetricv3.cvssv3.basescore").alias("score"), F.explode(F.flatten(nodes)).alias("m")) \
        .select("id", "score", F.get(part, 3).alias("vendor"), F.get(part, 4).alias("product"), F.get(part, 5).alias("version"),
                F.col("m.vulnerable").alias("vulnerable"), F.col("m.versionendexcluding").alias("end"))
    found = found.withColumn("place", version_key(F.col("version")))
    product = ["vendor", "product"]
    releases = found.where("place is not null").select(*product, "version", "place").distinct()
    # an open end lies above every version
    reach = F.struct(F.col("end").isNull().alias("open"), version_key(F.col("end")).alias("place"))
    ends = found.where("vulnerable and version = '*'").select(*product, "id", "score", "end", reach.alias("reach")) \
        .where("end is null or reach.place is not null").groupBy(*product, "id").agg(F.max("reach").alias("reach"), F.max("score").alias("score"))
    steps = ends.groupBy(*product, "reach").agg(F.count(F.lit(1)).alias("n"), F.max("score").alias("score"))
    here = F.struct(F.lit(False).alias("open"), F.col("place"))
    line = releases.select(*product, "version", here.alias("reach"), F.lit(0).cast("bigint").alias("n"), F.lit(None).cast("double").alias("score")) \
        .unionByName(steps.withColumn("version", F.lit(None).cast("string")))
    # an end version itself is not affected, so releases come before ends at the same place
    above = Window.partitionBy(*product).orderBy(F.desc("reach"), F.col("version").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    below_end = line.select(*product, "version", F.sum("n").over(above).alias("n"), F.max("score").over(above).alias("score")).where("version is not null")
    listed = found.where("vulnerable and place is not null").select(*product, "version", "place", "id", "score").distinct() \
        .join(ends.select(*product, "id", "reach"), [*product, "id"], "left") \
        .where(F.col("reach").isNull() | (F.col("reach") <= here)) \
        .groupBy(*product, "version").agg(F.count(F.lit(1)).alias("more"), F.max("score").alias("listed_score"))
    return below_end.join(listed, [*product, "version"], "left").select(
        *product, "version", (F.col("n") + F.coalesce("more", F.lit(0))).alias("vulnerabilities"),
        F.greatest("score", "listed_score").alias("worst_score"))


def feed_impact(items: DataFrame) -> DataFrame:
    """Flat index rows: id, descriptions, problem types, every CVSS v3 field, scores, configurations, dates."""
    v3 = "impact.basemetricv3"
    cols = [
        F.col("cve.cve_data_meta.id").alias("id"),
        F.col("feed_name"),
        F.transform(F.col("cve.description.description_data"), lambda d: d["value"]).alias("cve_description"),
        F.transform(F.col("cve.problemtype.problemtype_data"), lambda p: p["description"]).alias("problem_description"),
        *[F.col(f"{v3}.cvssv3.{f}").alias(f) for f in CVSS_FIELDS],
        F.col(f"{v3}.exploitabilityscore").alias("exploitabilityscore"),
        F.col(f"{v3}.impactscore").alias("impactscore"),
        F.col("configurations"),
        F.col("lastmodifieddate"),
        F.col("publisheddate"),
    ]
    return items.select(*cols)
