"""Retail sales jobs: curation of till exports, the star schema and revenue reports.

Every job here is a Spark plan over the raw ``till_exports`` lines and the
master tables (``stores``, ``product_categories``, ``products``,
``price_revisions``, ``finance_monthly``). Functions named after a report take
``(spark, data_dir)`` and return a DataFrame; the building blocks below them
take DataFrames so they compose and can be tested on small inputs.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillscope.functions.sales import (
    date_sk,
    line_revenue,
    money,
    month_name,
    weekday_name,
)
from tillscope.operators.dedup import LINE_KEY, keep_first
from tillscope.operators.integrity import key_uniqueness as _key_uniqueness
from tillscope.operators.integrity import merged_checksum, partial_digests
from tillscope.operators.temporal import temporal_join
from tillscope.session import new_work_dir
from tillscope.sources.export_files import parse_export_folder
from tillscope.sources.exports import name_parts, parse_exports, without_cr
from tillscope.sources.reports import write_report
from tillscope.sources.tables import read_table, table_fingerprint
from tillscope.sources.versions import Version, latest, publish, publish_tables, read_published, tables_root, versions

CURATED_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("business_date", T.DateType()),
        T.StructField("bill_no", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("qty", T.DecimalType(12, 3)),
        T.StructField("unit_price", T.DecimalType(12, 2)),
        T.StructField("line_type", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("line_key", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)
CURATED_COLUMNS = tuple(f.name for f in CURATED_SCHEMA.fields)
# Stored alongside the curated columns: where the kept copy of each line came from.
SOURCE_COLUMNS = ("file_name", "line_number")
STORED_SCHEMA = T.StructType(
    CURATED_SCHEMA.fields + [T.StructField("file_name", T.StringType()), T.StructField("line_number", T.IntegerType())]
)
PARTITION_COLUMNS = ("store_id", "year", "month")
CHECKSUM_COLUMNS = ("store_id", "business_date", "bill_no", "line_no", "product_code", "qty", "unit_price", "line_type")


# ---------------------------------------------------------------- curation


#: Lines of one store that are curated together; a store with more is cut into shares.
LINES_PER_SHARE = 500_000


def placed_by_store(parsed: DataFrame, raw: DataFrame, lines_per_share: int = LINES_PER_SHARE) -> DataFrame:
    """Parsed lines of ``raw``, placed by store (see ``placed_in_shares``)."""
    return placed_in_shares(parsed, store_sizes(raw), lines_per_share)


def store_sizes(raw: DataFrame) -> DataFrame:
    """``(store_id, n)``: export lines of each file, by the store in its name."""
    files = raw.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
    return files.select(name_parts(F.col("file_name"))[0].alias("store_id"), "n")


def placed_in_shares(lines: DataFrame, sizes: DataFrame, lines_per_share: int = LINES_PER_SHARE) -> DataFrame:
    """Sales lines shuffled by store and, within a large store, by ``share``; ``sizes`` counts them by store.

    All copies of a line meet in one task, and each task holds few stores, so
    the lines are written by store and month without another shuffle. Tasks
    stay as small however many lines there are. A bill mostly stays together,
    as its lines are stored in less space side by side.
    """
    # File names have two digits for the store, so there are at most a hundred.
    shares = sizes.groupBy("store_id").agg(F.ceil(F.sum("n") / lines_per_share).alias("shares")).checkpoint()
    total = shares.agg(F.sum("shares")).first()[0] or 0
    share = F.pmod(F.xxhash64("bill_no", F.floor(F.col("line_no") / 64)), F.coalesce("shares", F.lit(1)))
    placed = lines.join(F.broadcast(shares), "store_id", "left").withColumn("share", share).drop("shares")
    most = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(*([2 * total] if total > most else []), "store_id", "share")


def curate(parsed: DataFrame, keep: Sequence[str] = (), placed: Sequence[str] = ()) -> DataFrame:
    """Keep-first de-duplication plus derived columns; keeps ``file_name``, ``line_number`` and ``keep`` of the kept copy."""
    kept = keep_first(parsed, LINE_KEY, placed=placed)
    return kept.select(
        *CURATED_COLUMNS[:9],
        F.concat(F.col("bill_no"), F.lit("|"), F.col("line_no").cast("string")).alias("line_key"),
        F.year("business_date").alias("year"),
        F.month("business_date").alias("month"),
        "file_name",
        "line_number",
        *keep,
    )


def parsed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line of every export file conformed to the sales schema."""
    return parse_exports(read_table(spark, data_dir, "till_exports"))


#: Raised when the stored form of the curated table changes, so that no table of another form is read.
CURATED_LAYOUT = 1


def published_root(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the versions of a table, or group of tables, made from one source folder are published."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{tables_root(spark)}/{name}/{source}"


def publish_curated(spark: SparkSession, data_dir: str, reports: bool = False) -> str:
    """Ingest the exports into a new version of the curated table; returns its folder."""
    source = f"{table_fingerprint(spark, data_dir, 'till_exports')}-{CURATED_LAYOUT}"
    raw = read_table(spark, data_dir, "till_exports")
    return publish(spark, published_root(spark, data_dir, "curated_sales"), lambda folder: ingest(raw, folder, reports), source).folder


def curated_path(spark: SparkSession, data_dir: str) -> str:
    """Folder of the curated table of exactly these export files, published now if no earlier job did."""
    source = f"{table_fingerprint(spark, data_dir, 'till_exports')}-{CURATED_LAYOUT}"
    found = latest(spark, published_root(spark, data_dir, "curated_sales"), source)
    return found.folder if found else publish_curated(spark, data_dir)


def curated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated sales lines, read from the published ingest of the current exports.

    Any change to the export files leads to a new ingest. With
    ``spark.tillscope.tables.dir`` set, later applications read what this one published.
    """
    return read_curated(spark, curated_path(spark, data_dir))


def curated_month(spark: SparkSession, data_dir: str, year: int, month: int) -> DataFrame:
    """Curated lines of one calendar month of business date, read from that month's partitions only."""
    lines = read_curated(spark, curated_path(spark, data_dir), year=year, month=month)
    return lines.where(in_month(F.col("business_date"), year, month))


def write_curated(df: DataFrame, path: str, schema: T.StructType = STORED_SCHEMA, placed: bool = False) -> None:
    """Write curated lines (with the source of each kept copy) partitioned by store, year and month.

    Dynamic partition overwrite replaces only the store-months present in
    ``df``. The rebalance shuffles by the partition columns so each task writes
    few folders, and lets adaptive execution split a hot store-month into
    several files instead of one straggler task. ``placed`` says that the rows
    of a store already lie in few partitions.
    """
    rows = df.select(*schema.names)
    (
        (rows if placed else rows.hint("rebalance", *PARTITION_COLUMNS))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The curated table with the source columns of each kept copy."""
    return spark.read.schema(STORED_SCHEMA).parquet(path)


def read_curated(
    spark: SparkSession,
    path: str,
    store_id: str | None = None,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Read the curated table; predicates on the partition columns prune folders."""
    df = read_stored(spark, path)
    if store_id is not None:
        df = df.where(F.col("store_id") == store_id)
    if year is not None:
        df = df.where(F.col("year") == year)
    if month is not None:
        df = df.where(F.col("month") == month)
    return df.select(*CURATED_COLUMNS)


def ingest(raw: DataFrame, path: str, reports: bool = False) -> None:
    """Whole idempotent load of raw export lines into the partitioned curated table.

    With ``reports`` the run also writes, next to the data (in folders Spark
    skips when reading the table), the per-file audit of lines before, removed
    and after de-duplication, and the content checksum of the written rows with
    the digests of each store-month that it is made of.
    """
    spark = raw.sparkSession
    placed = placed_by_store(parse_exports(raw), raw)
    write_curated(curate(placed, placed=["store_id", "share"]), path, placed=True)
    if reports:
        stored = read_stored(spark, path)
        write_report(audit(raw, stored), f"{path}/_audit")
        partial_digests(stored, CHECKSUM_COLUMNS, PARTITION_COLUMNS).write.parquet(f"{path}/_digests")
        write_report(merged_checksum(spark.read.parquet(f"{path}/_digests")), f"{path}/_checksum")


def ingest_sales(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Load ``till_exports`` into a partitioned curated table, with audit and checksum, and return it.

    By default this publishes a new version of the table that later reports
    read (see ``curated_lines``). With ``out_path``, the store-months found are
    rewritten there with the same rows in every run.
    """
    if out_path:
        ingest(read_table(spark, data_dir, "till_exports"), out_path, reports=True)
    return read_curated(spark, out_path or publish_curated(spark, data_dir, reports=True))


ARRIVAL_SCHEMA = T.StructType(CURATED_SCHEMA.fields + [T.StructField("arrived_at", T.TimestampType())])


def ingest_export_folder(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Load the export files in a landing folder into a partitioned curated table and return it.

    Files are CSV or Parquet. ``arrived_at`` is the modification time of the
    file that each line was kept from, in whole seconds; it never decides which
    copy is kept.
    """
    path = out_path or new_work_dir(spark, "landed_sales")
    lines = curate(parse_export_folder(spark, folder), ["landed_at"])
    write_curated(lines.withColumn("arrived_at", F.date_trunc("second", "landed_at")), path, ARRIVAL_SCHEMA)
    return spark.read.schema(ARRIVAL_SCHEMA).parquet(path).select(*ARRIVAL_SCHEMA.names)


def parse_sales_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line conformed to the sales schema, before de-duplication."""
    return parsed_exports(spark, data_dir)


def audit(raw: DataFrame, kept: DataFrame) -> DataFrame:
    """Per export file: data lines carried, lines kept by de-duplication, lines removed.

    ``kept`` holds one row per curated line with the ``file_name`` of its kept
    copy. Raw counts need no parsing, only the header and empty lines excluded.
    """
    data = (F.col("line_number") > 1) & (without_cr(F.col("line_text")) != "")
    raw_counts = raw.groupBy("file_name").agg(F.count_if(data).alias("raw_rows"))
    kept_counts = kept.groupBy("file_name").agg(F.count(F.lit(1)).alias("kept_rows"))
    store, day = name_parts(F.col("file_name"))
    bad = F.raise_error(F.concat(F.lit("invalid export file name "), "file_name"))
    files = raw_counts.select(
        "file_name",
        F.coalesce(store, bad.cast("string")).alias("store_id"),
        F.coalesce(day, bad.cast("date")).alias("business_date"),
        "raw_rows",
    )
    return (
        files.join(kept_counts, "file_name", "left")
        .select(
            "file_name",
            "store_id",
            "business_date",
            F.col("raw_rows").cast("bigint").alias("raw_rows"),
            F.coalesce("kept_rows", F.lit(0)).cast("bigint").alias("kept_rows"),
        )
        .withColumn("removed_rows", F.col("raw_rows") - F.col("kept_rows"))
    )


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, kept and removed data lines per export file."""
    return audit(read_table(spark, data_dir, "till_exports"), read_stored(spark, curated_path(spark, data_dir)))


_COMPARED = ("product_code", "qty", "unit_price", "line_type", "ts")


def conflicts(parsed: DataFrame) -> DataFrame:
    """Keys whose later copies disagree with the kept copy (null equals null).

    Copies are first grouped by key and compared values (grouping treats
    nulls as equal), keeping each group's size and first source position; a
    key's kept copy lies in the group with the smallest first position. The
    per-group rows are then joined back to their key's kept group, so the
    export lines are parsed once and the join runs on compact groups.
    """
    groups = parsed.groupBy(*LINE_KEY, *_COMPARED).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("file_name", "line_number")).alias("first")
    )
    keys = groups.groupBy(*LINE_KEY).agg(
        F.sum("n").alias("copies"),
        F.min(F.struct(F.col("first"), F.col("n"), F.col("unit_price"))).alias("kept"),
    ).where(F.col("copies") > 1)
    k = keys.alias("k")
    g = groups.alias("g")
    cond = [F.col(f"k.{c}").eqNullSafe(F.col(f"g.{c}")) for c in LINE_KEY]
    in_kept = F.col("g.first") == F.col("k.kept.first")
    joined = k.join(g, cond, "inner")
    return (
        joined.groupBy(*[F.col(f"k.{c}").alias(c) for c in LINE_KEY])
        .agg(
            F.first("k.copies").cast("bigint").alias("copies"),
            F.sum(F.when(~in_kept, F.col("g.n")).otherwise(0)).cast("bigint").alias("conflicting_copies"),
            F.first("k.kept.first.file_name").alias("kept_file"),
            F.first("k.kept.unit_price").alias("kept_unit_price"),
            F.max(F.when(~in_kept | (F.col("g.n") > 1), F.col("g.unit_price"))).alias("max_other_unit_price"),
        )
        .where(F.col("conflicting_copies") > 0)
    )


def resend_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines whose resent or repeated copies disagree with the kept copy."""
    return conflicts(parsed_exports(spark, data_dir))


def dataset_checksum(spark: SparkSession, data_dir: str, reruns: int = 3) -> DataFrame:
    """Row count and order-independent content digest of the curated lines, the same in ``reruns`` full ingests.

    Every ingest starts from the raw exports and publishes its own version; if
    any two differ, the job fails.
    """
    found = {}
    for _ in range(reruns):
        path = publish_curated(spark, data_dir, reports=True)
        found[path] = merged_checksum(spark.read.parquet(f"{path}/_digests"))
    if len({tuple(df.first()) for df in found.values()}) > 1:
        raise RuntimeError(f"ingests of the same exports differ: {', '.join(found)}")
    return found[path]


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows against distinct (store_id, bill_no, line_no) of the curated lines."""
    return _key_uniqueness(curated_lines(spark, data_dir), LINE_KEY)


def line_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated lines per line type."""
    return curated_lines(spark, data_dir).groupBy("line_type").agg(F.count(F.lit(1)).alias("lines"))


# ---------------------------------------------------------------- star schema

DIM_PRODUCT_COLUMNS = ("product_sk", "product_code", "product_name", "category_id", "valid_from", "valid_to", "is_current")


def dim_product(products: DataFrame) -> DataFrame:
    """Every version of every product code, with its validity interval."""
    return products.select(*DIM_PRODUCT_COLUMNS)


def dimensions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """dim_store and dim_category as they are, and dim_product with all versions."""
    return {
        "dim_store": read_table(spark, data_dir, "stores"),
        "dim_category": read_table(spark, data_dir, "product_categories"),
        "dim_product": dim_product(read_table(spark, data_dir, "products")),
    }


def build_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a new version of the three dimensions together and return its dim_product."""
    version = publish_tables(spark, published_root(spark, data_dir, "dimensions"), dimensions(spark, data_dir))
    return spark.read.parquet(f"{version.folder}/dim_product")


def fact_sales(curated: DataFrame, products: DataFrame) -> DataFrame:
    """Sales fact: every curated line, its resolved product version and revenue.

    Left point-in-time join on product_code and business_date: DISC, TAX,
    TENDER and unknown codes keep one row with null product_sk; overlapping
    versions repeat a line once per match.
    """
    p = products.select("product_sk", F.col("product_code").alias("_code"), "valid_from", "valid_to")
    joined = temporal_join(curated, p, [("product_code", "_code")], "business_date", "valid_from", "valid_to", how="left")
    return joined.select(
        "store_id",
        date_sk(F.col("business_date")).alias("date_sk"),
        "product_sk",
        "product_code",
        "bill_no",
        "line_no",
        "qty",
        "unit_price",
        line_revenue(F.col("qty"), F.col("unit_price"), F.col("line_type")).cast("decimal(25,5)").alias("revenue_amount"),
        "line_type",
        "business_date",
    )


def build_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a new version of the sales fact table and return it."""
    fact = fact_sales(curated_lines(spark, data_dir), read_table(spark, data_dir, "products"))
    version = publish_tables(spark, published_root(spark, data_dir, "fact_sales"), {"fact_sales": fact})
    return spark.read.parquet(f"{version.folder}/fact_sales")


def publish_star_schema(spark: SparkSession, data_dir: str, root: str, landed_before: dt.datetime | None = None) -> Version:
    """Publish fact and dimensions together as the next version below ``root``.

    ``landed_before`` leaves out export files that landed later, to publish the
    state of an earlier day.
    """
    raw = read_table(spark, data_dir, "till_exports")
    if landed_before is not None:
        raw = raw.where(F.col("landed_at") < F.lit(landed_before))
    fact = fact_sales(curate(parse_exports(raw)), read_table(spark, data_dir, "products"))
    return publish_tables(spark, root, {"fact_sales": fact, **dimensions(spark, data_dir)}, str(landed_before or "all files"))


def revenue_by_version(spark: SparkSession, root: str) -> DataFrame:
    """Rows and revenue of each store in every published version of the star schema."""
    reports = []
    for number in [v.number for v in versions(spark, root)]:
        fact, stores = (read_published(spark, root, name, number) for name in ("fact_sales", "dim_store"))
        totals = fact.groupBy("store_id").agg(F.count(F.lit(1)).alias("fact_rows"), money(F.coalesce(F.sum("revenue_amount"), F.lit(0))).alias("revenue"))
        named = totals.join(stores.select("store_id", "store_name"), "store_id", "left")
        reports.append(named.select(F.lit(number).alias("version"), "store_id", "store_name", "fact_rows", "revenue"))
    return functools.reduce(DataFrame.unionByName, reports)


def star_schema_history(
    spark: SparkSession, data_dir: str, landed_before: Sequence[dt.datetime | None] = (dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc), None)
) -> DataFrame:
    """Publish the star schema as it stood at several times, each as a version, and compare the stores' revenue in them."""
    root = f"{tables_root(spark)}/star_schema/{uuid.uuid4().hex}"
    for time in landed_before:
        publish_star_schema(spark, data_dir, root, time)
    return revenue_by_version(spark, root)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row with the sizes of the star schema tables."""
    fact = fact_sales(curated_lines(spark, data_dir), read_table(spark, data_dir, "products"))
    parts = [
        ("dim_store", read_table(spark, data_dir, "stores")),
        ("dim_category", read_table(spark, data_dir, "product_categories")),
        ("dim_product", read_table(spark, data_dir, "products")),
        ("fact_sales", fact),
    ]
    counted = None
    for name, df in parts:
        one = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table"), "n")
        counted = one if counted is None else counted.unionByName(one)
    return counted.agg(*[F.sum(F.when(F.col("table") == name, F.col("n"))).cast("bigint").alias(name) for name, _ in parts])


def dashboard(fact: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Gross revenue by store, category, weekday name and month number.

    Rows without a product version (discounts, tax, tender, unknown codes) drop
    out of the inner joins, so the figure is gross of discounts.
    """
    p = products.select("product_sk", "category_id")
    c = categories.select("category_id", "category_name")
    rows = fact.where(F.col("product_sk").isNotNull()).join(p, "product_sk").join(c, "category_id")
    return (
        rows.groupBy(
            "store_id",
            "category_name",
            weekday_name(F.col("business_date")).alias("day_of_week"),
            F.month("business_date").alias("month_number"),
        )
        .agg(money(F.sum("revenue_amount")).alias("revenue"))
        .orderBy("month_number", "store_id", "category_name", "day_of_week")
    )


def dashboard_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross revenue by store x category x weekday x month for the sales dashboard."""
    products = read_table(spark, data_dir, "products")
    fact = fact_sales(curated_lines(spark, data_dir), products)
    return dashboard(fact, products, read_table(spark, data_dir, "product_categories"))


# ---------------------------------------------------------------- revenue


def _month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    start = dt.date(year, month, 1)
    end = dt.date(year + (month == 12), month % 12 + 1, 1)
    return start, end


def in_month(date: Column, year: int, month: int) -> Column:
    """Half-open range filter on a date column: first of the month to first of the next."""
    start, end = _month_bounds(year, month)
    return (date >= F.lit(start)) & (date < F.lit(end))


def revenue_of(lines: DataFrame, price: str = "unit_price") -> Column:
    """Sum of line revenue at ``price``, rounded to 2 places."""
    return money(F.sum(line_revenue(F.col("qty"), F.col(price), F.col("line_type"))))


def store_month_revenue(
    spark: SparkSession, data_dir: str, store_id: str = "S05", year: int = 2025, month: int = 10
) -> DataFrame:
    """Revenue of one store in one month, read from that store-month partition only."""
    lines = read_curated(spark, curated_path(spark, data_dir), store_id, year, month)
    return store_period_revenue(lines, store_id, year, month)


def store_period_revenue(curated: DataFrame, store_id: str, year: int, month: int) -> DataFrame:
    """Lines and net revenue of one store-month; one row even when nothing matches."""
    lines = curated.where((F.col("store_id") == store_id) & in_month(F.col("business_date"), year, month))
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        revenue_of(lines).alias("revenue"),
    ).select(
        F.lit(store_id).alias("store_id"),
        F.lit(year).cast("int").alias("year"),
        F.lit(month).cast("int").alias("month"),
        "lines",
        "revenue",
    )


def store_monthly(curated: DataFrame) -> DataFrame:
    """Lines and net revenue of every store-month present."""
    return curated.groupBy(
        "store_id", F.year("business_date").alias("year"), F.month("business_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("lines"), revenue_of(curated).alias("revenue"))


def store_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue of every store in every month."""
    return store_monthly(curated_lines(spark, data_dir))


def monthly(curated: DataFrame, year: int = 2025) -> DataFrame:
    """Net revenue per calendar month of ``year``, all stores and line types."""
    lines = curated.where((F.col("year") == year) & (F.year("business_date") == year))
    return lines.groupBy(
        F.month("business_date").alias("month_number"), month_name(F.col("business_date")).alias("month_name")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        money(F.sum(line_revenue(F.col("qty"), F.col("unit_price"), F.col("line_type"))), 18).alias("pipeline_revenue"),
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue per calendar month of 2025 over all stores and line types."""
    return monthly(curated_lines(spark, data_dir))


_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def read_finance(finance: DataFrame) -> DataFrame:
    """Finance control totals read leniently: rows that are not a plain decimal are skipped."""
    return finance.where(F.col("finance_revenue").rlike(_PLAIN_DECIMAL)).select(
        "month", F.col("finance_revenue").try_cast("decimal(18,2)").alias("finance_revenue")
    ).where(F.col("finance_revenue").isNotNull())


def read_finance_file(spark: SparkSession, path: str) -> DataFrame:
    """Finance control totals from the CSV file kept by hand.

    A line counts when it has exactly two fields and the second is a plain
    number, which the header's is not; any other line is skipped, never repaired.
    """
    fields = spark.read.text(path).select(F.split("value", ",", -1).alias("f")).where(F.size("f") == 2)
    totals = fields.where(F.col("f")[1].rlike(r"^-?[0-9]+(\.[0-9]+)?$"))
    return totals.select(
        F.nullif(F.col("f")[0], F.lit("")).alias("month"), F.col("f")[1].cast("decimal(18,2)").alias("finance_revenue")
    )


# Months whose differences have a known explanation, by month number.
KNOWN_REASONS = {3: "REVENUE DEFINITION DIFFERENCE", 7: "SOURCE-DATA ISSUE"}


def reconcile(pipeline: DataFrame, finance: DataFrame, tolerance: float = 0.01, reasons: dict[int, str] | None = None) -> DataFrame:
    """Compare monthly pipeline revenue with finance totals and classify the differences."""
    reasons = KNOWN_REASONS if reasons is None else reasons
    joined = pipeline.join(finance, F.lower(pipeline["month_name"]) == F.lower(finance["month"]), "inner")
    diff = (F.col("finance_revenue") - F.col("pipeline_revenue")).cast("decimal(18,2)")
    label = F.when(F.abs(diff) < F.lit(tolerance), F.lit("MATCH"))
    for month_number, reason in reasons.items():
        label = label.when(F.col("month_number") == month_number, F.lit(reason))
    label = label.otherwise(F.lit("INVESTIGATE PIPELINE"))
    return joined.select(
        "month_number", "month_name", "pipeline_revenue", "finance_revenue", diff.alias("difference"), label.alias("classification")
    ).orderBy("month_number", "finance_revenue")


def reconcile_finance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly pipeline revenue against finance's signed-off totals."""
    return reconcile(monthly(curated_lines(spark, data_dir)), read_finance(read_table(spark, data_dir, "finance_monthly")))


# ---------------------------------------------------------------- point-in-time prices


def price_lookup(curated: DataFrame, products: DataFrame, prices: DataFrame) -> DataFrame:
    """Sale lines with the product version and list selling price in force on their business date."""
    p = products.select("product_sk", F.col("product_code").alias("_code"), "product_name", "valid_from", "valid_to")
    with_product = temporal_join(curated, p, [("product_code", "_code")], "business_date", "valid_from", "valid_to")
    r = prices.select(F.col("product_sk").alias("_sk"), "selling_price", "effective_from", "effective_to")
    with_price = temporal_join(with_product, r, [("product_sk", "_sk")], "business_date", "effective_from", "effective_to")
    return with_price.select(
        "store_id", "bill_no", "line_no", "product_code", "business_date", "product_sk", "product_name",
        F.col("selling_price").alias("historical_price"), "effective_from", "effective_to", "qty", "unit_price", "line_type",
    )


LOOKUP_COLUMNS = (
    "store_id", "bill_no", "line_no", "product_code", "business_date", "product_sk", "product_name",
    "historical_price", "effective_from", "effective_to",
)


def historical_price_lookup(spark: SparkSession, data_dir: str, year: int = 2025, month: int = 3) -> DataFrame:
    """Sale lines of one month with the product version and list price in force that day."""
    curated = curated_month(spark, data_dir, year, month)
    return price_lookup(curated, read_table(spark, data_dir, "products"), read_table(spark, data_dir, "price_revisions")).select(*LOOKUP_COLUMNS)


def historical_price_revenue(spark: SparkSession, data_dir: str, year: int = 2025, month: int = 10) -> DataFrame:
    """Revenue of one month re-priced at the list selling price in force each day."""
    curated = curated_month(spark, data_dir, year, month)
    rows = price_lookup(curated, read_table(spark, data_dir, "products"), read_table(spark, data_dir, "price_revisions"))
    return rows.agg(revenue_of(rows, "historical_price").alias("historical_revenue"), F.count(F.lit(1)).alias("lines"))


def price_basis(lookup: DataFrame, types=("SALE", "RETURN", "VOID")) -> DataFrame:
    """Per month: matched lines, revenue at till prices and at list prices, and their difference."""
    def total(price: str) -> Column:
        return money(F.sum(line_revenue(F.col("qty"), F.col(price), F.col("line_type"), types)))

    return (
        lookup.groupBy(F.year("business_date").alias("year"), F.month("business_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("lines"), total("unit_price").alias("till_revenue"), total("historical_price").alias("list_revenue"))
        .withColumn("difference", (F.col("till_revenue") - F.col("list_revenue")).cast("decimal(38,2)"))
    )


def price_basis_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, till-price revenue of product lines against list-price revenue of the same lines."""
    rows = price_lookup(curated_lines(spark, data_dir), read_table(spark, data_dir, "products"), read_table(spark, data_dir, "price_revisions"))
    return price_basis(rows)


def category_revenue(curated: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Revenue by store and category, largest first; unmatched lines (discounts included) drop out."""
    p = products.select(F.col("product_code").alias("_code"), "category_id", "valid_from", "valid_to")
    rows = temporal_join(curated, p, [("product_code", "_code")], "business_date", "valid_from", "valid_to")
    rows = rows.join(categories.select("category_id", "category_name"), "category_id")
    return rows.groupBy("store_id", "category_name").agg(revenue_of(rows).alias("revenue")).orderBy(F.desc("revenue"))


# ---------------------------------------------------------------- master data checks

SALE_PRODUCT_TYPES = ("SALE", "RETURN", "VOID")


def unresolved_lines(curated: DataFrame, products: DataFrame) -> DataFrame:
    """Product lines whose code matches no version valid on their business date, with the reason."""
    lines = curated.where(F.col("line_type").isin(*SALE_PRODUCT_TYPES))
    p = products.select(F.col("product_code").alias("_code"), "valid_from", "valid_to")
    missing = temporal_join(lines, p, [("product_code", "_code")], "business_date", "valid_from", "valid_to", how="left_anti")
    codes = products.select(F.col("product_code").alias("_known")).distinct()
    flagged = missing.join(codes, missing["product_code"] == codes["_known"], "left")
    return flagged.select(
        "store_id", "bill_no", "line_no", "product_code", "business_date", "line_type",
        F.when(F.col("_known").isNull(), F.lit("unknown code")).otherwise(F.lit("outside validity")).alias("reason"),
        line_revenue(F.col("qty"), F.col("unit_price"), F.col("line_type")).cast("decimal(25,5)").alias("revenue_amount"),
    )


def unresolved_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated product lines whose code resolves to no product version that day."""
    return unresolved_lines(curated_lines(spark, data_dir), read_table(spark, data_dir, "products"))


def version_overlaps(products: DataFrame) -> DataFrame:
    """Pairs of versions of one product code whose closed validity intervals intersect.

    Output-sensitive: versions are ranked per code by (valid_from, product_sk);
    a running count over start dates and end dates gives, for each version,
    how many versions of its code start on or before its end. The versions
    ranked after it up to that count are exactly those starting inside its
    interval, so only overlapping pairs are ever generated.
    """
    from pyspark.sql import Window

    v = products.select("product_code", "product_sk", "valid_from", "valid_to")
    ranked = v.withColumn("r", F.row_number().over(Window.partitionBy("product_code").orderBy("valid_from", "product_sk")))
    events = ranked.select("product_code", F.col("valid_from").alias("d"), F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("sk")).unionByName(
        ranked.select("product_code", F.col("valid_to").alias("d"), F.lit(1).alias("kind"), F.col("product_sk").alias("sk"))
    )
    running = Window.partitionBy("product_code").orderBy("d", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reach = events.withColumn("started", F.sum(1 - F.col("kind")).over(running)).where(F.col("kind") == 1).select(
        F.col("sk").alias("product_sk"), F.col("started").cast("int").alias("last")
    )
    a = ranked.join(reach, "product_sk").where(F.col("last") > F.col("r"))
    partners = a.select(
        "product_code", F.col("product_sk").alias("sk_x"), F.col("valid_from").alias("from_x"), F.col("valid_to").alias("to_x"),
        F.explode(F.sequence(F.col("r") + 1, F.col("last"))).alias("r"),
    )
    b = ranked.select("product_code", "r", F.col("product_sk").alias("sk_y"), F.col("valid_from").alias("from_y"), F.col("valid_to").alias("to_y"))
    pairs = partners.join(b, ["product_code", "r"])
    return pairs.select(
        "product_code",
        F.least("sk_x", "sk_y").alias("sk_a"),
        F.greatest("sk_x", "sk_y").alias("sk_b"),
        F.greatest("from_x", "from_y").alias("overlap_from"),
        F.least("to_x", "to_y").alias("overlap_to"),
    ).withColumn("overlap_days", (F.datediff("overlap_to", "overlap_from") + 1).cast("int"))


def product_version_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product codes whose version intervals overlap and so fan out point-in-time joins."""
    return version_overlaps(read_table(spark, data_dir, "products"))


def interval_issues(prices: DataFrame) -> DataFrame:
    """Gaps and overlaps between consecutive price revisions of each product."""
    from pyspark.sql import Window

    w = Window.partitionBy("product_sk").orderBy("effective_from", "revision_id")
    nxt = prices.select(
        "product_sk",
        F.col("revision_id").alias("prev_revision_id"),
        F.col("effective_to").alias("prev_to"),
        F.lead("revision_id").over(w).alias("next_revision_id"),
        F.lead("effective_from").over(w).alias("next_from"),
        F.lead("effective_to").over(w).alias("next_to"),
    ).where(F.col("next_revision_id").isNotNull())
    expected = F.date_add("prev_to", 1)
    issues = nxt.where(F.col("next_from") != expected)
    return issues.select(
        "product_sk", "prev_revision_id", "next_revision_id",
        F.when(F.col("next_from") > expected, F.lit("gap")).otherwise(F.lit("overlap")).alias("issue"),
        F.when(
            F.col("next_from") > expected, F.datediff("next_from", "prev_to") - 1
        ).otherwise(F.datediff(F.least("prev_to", "next_to"), "next_from") + 1).cast("int").alias("days"),
    )


def price_interval_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps and overlaps in the effective intervals of price revisions."""
    return interval_issues(read_table(spark, data_dir, "price_revisions"))


def federated_category_revenue(
    spark: SparkSession,
    curated_path: str,
    jdbc_url: str,
    products_table: str = "PRODUCTS",
    categories_table: str = "PRODUCT_CATEGORIES",
    store_id: str = "S05",
    year: int = 2025,
    month: int = 10,
) -> DataFrame:
    """Revenue by store and category for one store-month of the curated Parquet table,
    joined with product masters read live from a database over JDBC.

    Only the store-month partition of the sales is read. The masters are read
    in place, never copied: the product table by ranges of its key, and only
    the versions of products that the store sold in that month.
    """
    from tillscope.sources.jdbc import read_jdbc_ranges, read_jdbc_table, with_keys

    lines = read_curated(spark, curated_path, store_id, year, month).where(in_month(F.col("business_date"), year, month))
    products = with_keys(read_jdbc_ranges(spark, jdbc_url, products_table, "product_sk"), "product_code", lines, "product_code")
    products = products.select("product_code", "category_id", "valid_from", "valid_to")
    categories = read_jdbc_table(spark, jdbc_url, categories_table).select("category_id", "category_name")
    return category_revenue(lines, products, categories)


# ---------------------------------------------------------------- deliveries and baskets


def covered_days(files: DataFrame, stores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store-days named by any export file, and the days expected of each store: ``store_id, since, until``.

    Days are expected from the first to the last business date of any file,
    and not before a store opened. ``files`` has a ``file_name`` column.
    """
    store, day = name_parts(F.col("file_name"))
    bad = F.raise_error(F.concat(F.lit("invalid export file name "), "file_name"))
    covered = files.select("file_name").distinct().select(
        F.coalesce(store, bad.cast("string")).alias("store_id"), F.coalesce(day, bad.cast("date")).alias("day")
    ).distinct().checkpoint()
    span = covered.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    first, last = (F.lit(d).cast("date") for d in span)
    expected = stores.select("store_id", F.greatest(first, "opened_on").alias("since"), last.alias("until"))
    return covered, expected.where(first.isNotNull() & (F.col("since") <= F.col("until")))


def missing_days(files: DataFrame, stores: DataFrame) -> DataFrame:
    """Unbroken runs of expected days without any export file, per store."""
    covered, expected = covered_days(files, stores)
    # The days just outside the expected ones close the first and the last run.
    edges = expected.select("store_id", F.explode(F.array(F.date_sub("since", 1), F.date_add("until", 1))).alias("day"))
    inside = covered.join(expected, "store_id").where(F.col("day") >= F.col("since")).select("store_id", "day")
    following = F.lead("day").over(Window.partitionBy("store_id").orderBy("day"))
    gaps = inside.unionByName(edges).select("store_id", "day", following.alias("next")).where(F.datediff("next", "day") > 1)
    return gaps.select(
        "store_id", F.date_add("day", 1).alias("first_day"), F.date_sub("next", 1).alias("last_day"), (F.datediff("next", "day") - 1).alias("days")
    )


def missing_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days for which a store delivered no export file, the usual cause of a gap to finance's totals."""
    return missing_days(read_table(spark, data_dir, "till_exports"), read_table(spark, data_dir, "stores"))


def restatements(raw: DataFrame) -> DataFrame:
    """Lines and revenue of each month as they stood on every day on which files landed.

    A sales line's kept copy changes only when an earlier file (or position)
    lands, so each change is one entry that adds the new copy to its month and
    one that takes the old one away. Running sums over these daily entries give
    every snapshot without curating the exports again for each day.
    """
    landed = raw.groupBy("file_name").agg(F.to_date(F.min("landed_at")).alias("day"))
    amount = F.coalesce(line_revenue(F.col("qty"), F.col("unit_price"), F.col("line_type")), F.lit(0)).cast("decimal(25,5)")
    copies = parse_exports(raw).join(landed, "file_name").select(
        *LINE_KEY, "day", F.struct("file_name", "line_number", F.trunc("business_date", "month").alias("month"), amount.alias("amount")).alias("copy")
    )
    daily = copies.groupBy(*LINE_KEY, "day").agg(F.min("copy").alias("copy"))
    so_far = Window.partitionBy(*LINE_KEY).orderBy("day")
    kept = daily.select("day", F.min("copy").over(so_far).alias("new"), F.min("copy").over(so_far.rowsBetween(Window.unboundedPreceding, -1)).alias("old"))
    changed = kept.where(~F.col("new").eqNullSafe(F.col("old")))
    entries = changed.select("day", F.explode(F.array(
        F.struct(F.col("new.month").alias("month"), F.lit(1).alias("lines"), F.col("new.amount").alias("amount")),
        F.struct(F.col("old.month").alias("month"), F.lit(-1).alias("lines"), (-F.col("old.amount")).alias("amount")),
    )).alias("e")).where(F.col("e.month").isNotNull())
    changes = entries.groupBy("day", "e.month").agg(F.sum("e.lines").alias("lines"), F.sum("e.amount").alias("amount")).checkpoint()
    # From here on there is one row for each day and month at most.
    days = landed.select("day").distinct()
    last = days.agg(F.max("day")).first()[0]
    by_month = Window.partitionBy("month").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_month), 1), F.lit(last).cast("date"))
    totals = changes.select("month", "day", until.alias("until"), F.sum("lines").over(by_month).alias("lines"), money(F.sum("amount").over(by_month)).alias("revenue"))
    snapshots = totals.select("month", "lines", "revenue", F.explode(F.sequence("day", "until")).alias("day")).join(days, "day", "left_semi")
    return snapshots.select("*", F.lag("revenue").over(by_month).alias("before"), F.lag("lines").over(by_month).alias("lines_before")).where("lines > 0").select(
        F.col("day").alias("as_of_date"),
        F.year("month").alias("year"),
        F.month("month").alias("month"),
        "lines",
        "revenue",
        (F.col("revenue") - F.when(F.col("lines_before") > 0, F.col("before")).otherwise(0)).cast("decimal(38,2)").alias("change"),
    )


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's revenue grew and changed as late files and resends landed."""
    return restatements(read_table(spark, data_dir, "till_exports"))


def bought_together(fact: DataFrame) -> DataFrame:
    """Pairs of products that share a bill, with support and lift.

    A bill holds a product when its SALE and VOID lines leave a positive
    quantity. Bills are small, so pairing within them grows with the lines.
    """
    held = fact.where(F.col("product_sk").isNotNull() & F.col("bill_no").isNotNull() & F.col("line_type").isin("SALE", "VOID"))
    items = held.groupBy("store_id", "bill_no", "product_sk", "product_code").agg(F.sum("qty").alias("qty")).where("qty > 0").drop("qty").checkpoint()
    baskets = items.select("store_id", "bill_no").distinct().count()
    single = items.groupBy("product_sk").agg(F.count(F.lit(1)).alias("n"))
    side = lambda x: items.select("store_id", "bill_no", F.col("product_sk").alias(f"product_{x}"), F.col("product_code").alias(f"code_{x}"))
    pairs = side("a").join(side("b"), ["store_id", "bill_no"]).where("product_a < product_b AND code_a <> code_b")
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
    for x in ("a", "b"):
        counted = counted.join(single.select(F.col("product_sk").alias(f"product_{x}"), F.col("n").alias(f"baskets_{x}")), f"product_{x}")
    return counted.select(
        "product_a", "product_b", "baskets", "baskets_a", "baskets_b",
        (F.col("baskets") / F.lit(float(baskets))).alias("support"),
        (F.col("baskets") * F.lit(float(baskets)) / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift"),
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products customers buy together, over all bills, to plan shelves and promotions."""
    return bought_together(fact_sales(curated_lines(spark, data_dir), read_table(spark, data_dir, "products")))
