"""The streaming listing jobs. Each ``*_stream`` function starts (and, with
``available_now``, drains) a streaming query over a landing folder of
delivered files; each ``*_result`` function reads what the job has
published so far."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immostar.functions.dates import month_start, parse_ymd, utc_date
from immostar.functions.numbers import is_plain_decimal
from immostar.functions.text import is_na_token, normalize_text
from immostar.operators.rows import dedup_last, split_noted, split_repeated
from immostar.plans.quality import LATE_AFTER_DAYS
from immostar.sources.catalog import path_exists
from immostar.sources.listings import FILE_ORDER, LISTING_COLUMNS, RAW_TYPED_SCHEMA, type_raw_columns
from immostar.streaming.changelog import ChangeLog
from immostar.streaming.deliveries import (
    DEFAULT_FILES_PER_BATCH,
    StateTable,
    StreamPaths,
    new_lines,
    read_batches,
    read_deliveries,
    run_to_end,
    write_batch_partition,
)

ORDER = list(FILE_ORDER)
STAGED_SCHEMA = T.StructType([f for f in RAW_TYPED_SCHEMA.fields if f.name in LISTING_COLUMNS])


def _last_line() -> Column:
    return F.max("ligne").alias("derniere_ligne")


def _start(writer, paths: StreamPaths, available_now: bool):
    writer = writer.option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------- staging


def _insert_new_ids(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Append the rows whose ``annonce_id`` is not yet in the parquet folder
    at ``path``; the folder is the set of ids seen so far, so replaying a
    batch after a restart inserts nothing twice."""
    if path_exists(spark, path):
        # Probe the published ids with this batch's ids (small, bounded by the
        # micro-batch) so the history is scanned without being shuffled; only
        # the ids that collide come back for the anti-join.
        batch_ids = rows.select("annonce_id").distinct()
        seen = spark.read.schema(rows.schema).parquet(path).select("annonce_id").join(batch_ids, "annonce_id", "left_semi")
        rows = rows.join(seen, "annonce_id", "left_anti")
    rows.write.mode("append").option("compression", "zstd").parquet(path)


def stage_listings_stream(spark: SparkSession, landing_dir: str, available_now: bool = True,
                          files_per_batch: int = DEFAULT_FILES_PER_BATCH, paths: StreamPaths | None = None):
    """Stage each listing id once, with its first line in file order. Each
    micro-batch keeps its first line per id (a window group limit applied
    before the shuffle, so a hot id costs one row per task) and inserts the
    ids the staging folder does not hold yet."""
    from immostar.plans.listings import first_line_per_listing

    paths = paths or StreamPaths(spark, landing_dir, "stage_listings")
    lines = type_raw_columns(read_deliveries(spark, landing_dir, files_per_batch))
    out = paths.sub("staging")

    def sink(batch: DataFrame, batch_id: int) -> None:
        _insert_new_ids(batch.sparkSession, first_line_per_listing(batch), out)

    q = _start(lines.writeStream.foreachBatch(sink), paths, available_now)
    if available_now:
        run_to_end(q)
    return q


def stage_listings_result(spark: SparkSession, landing_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    paths = paths or StreamPaths(spark, landing_dir, "stage_listings")
    return read_batches(spark, paths.sub("staging"), STAGED_SCHEMA).select(*STAGED_SCHEMA.fieldNames())


# ---------------------------------------------------------------- latest state

STATE_SCHEMA = T.StructType(STAGED_SCHEMA.fields + [T.StructField(c, RAW_TYPED_SCHEMA[c].dataType) for c in ORDER])


def latest_listing_state_stream(spark: SparkSession, landing_dir: str, available_now: bool = True,
                                files_per_batch: int = DEFAULT_FILES_PER_BATCH, paths: StreamPaths | None = None):
    """Upsert every line into the listing state, a table with one row per id:
    each micro-batch merges its lines and keeps the last in file order.
    Re-delivered copies and files that arrive late change nothing newer."""
    paths = paths or StreamPaths(spark, landing_dir, "latest_listing_state")
    lines = type_raw_columns(read_deliveries(spark, landing_dir, files_per_batch)).select(*STATE_SCHEMA.fieldNames())

    def sink(batch: DataFrame, batch_id: int) -> None:
        state = StateTable(batch.sparkSession, paths.sub("state"), STATE_SCHEMA)
        state.replace(dedup_last(state.before(batch_id).unionByName(batch), ["annonce_id"], ORDER), batch_id)

    q = _start(lines.writeStream.foreachBatch(sink), paths, available_now)
    if available_now:
        run_to_end(q)
    return q


def latest_listing_state_result(spark: SparkSession, landing_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """The listing state table."""
    paths = paths or StreamPaths(spark, landing_dir, "latest_listing_state")
    state = StateTable(spark, paths.sub("state"), STATE_SCHEMA).latest()
    return state.select(*LISTING_COLUMNS, F.col("recu_le").alias("vu_le"))


# ---------------------------------------------------------------- change log of the listing state


def listing_change_log_stream(spark: SparkSession, landing_dir: str, available_now: bool = True,
                              files_per_batch: int = DEFAULT_FILES_PER_BATCH, paths: StreamPaths | None = None, rewrite_every: int = 8):
    """Log every line as a change of its listing's state, and rewrite the log
    into one row per id after every ``rewrite_every`` micro-batches, and once more when
    all files present have been read. Between rewrites a micro-batch writes its own lines
    only, so this suits many small batches over a large state."""
    paths = paths or StreamPaths(spark, landing_dir, "listing_change_log")
    lines = type_raw_columns(read_deliveries(spark, landing_dir, files_per_batch))

    def sink(batch: DataFrame, batch_id: int) -> None:
        log = listing_change_log(batch.sparkSession, paths)
        log.add(batch, batch_id)
        if (batch_id + 1) % rewrite_every == 0:
            log.rewrite()

    q = _start(lines.writeStream.foreachBatch(sink), paths, available_now)
    if available_now:
        run_to_end(q)
        listing_change_log(spark, paths).rewrite()
    return q


def listing_change_log(spark: SparkSession, paths: StreamPaths) -> ChangeLog:
    return ChangeLog(spark, paths.sub("log"), STATE_SCHEMA, ["annonce_id"], ORDER)


def listing_change_log_result(spark: SparkSession, landing_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """The log as it is, with the time of each entry."""
    paths = paths or StreamPaths(spark, landing_dir, "listing_change_log")
    return listing_change_log(spark, paths).read().select(*LISTING_COLUMNS, F.col("recu_le").alias("vu_le"))


# ---------------------------------------------------------------- daily new listings

FILE_DAY_SCHEMA = T.StructType(
    [
        T.StructField("fichier", T.StringType()),
        T.StructField("derniere_ligne", T.LongType()),
        T.StructField("jour", T.DateType()),
        T.StructField("n_lignes", T.LongType()),
    ]
)
FIRST_SEEN_SCHEMA = T.StructType([T.StructField("annonce_id", T.StringType()), T.StructField("jour", T.DateType())])


def daily_new_listings_stream(spark: SparkSession, landing_dir: str, available_now: bool = True,
                              files_per_batch: int = DEFAULT_FILES_PER_BATCH, paths: StreamPaths | None = None):
    """Per UTC arrival day: lines, and ids whose first line arrives that day.
    Each micro-batch logs the counts of its new lines and, per id, the
    first day in the batch. The log of counts also tells which lines are
    done. A file that arrives late moves its ids' first day back."""
    paths = paths or StreamPaths(spark, landing_dir, "daily_new_listings")
    lines = read_deliveries(spark, landing_dir, files_per_batch).select(
        "annonce_id", "fichier", "ligne", utc_date("recu_le").alias("jour")
    )
    counts_path, seen_path = paths.sub("counts"), paths.sub("first_seen")

    def sink(batch: DataFrame, batch_id: int) -> None:
        log = read_batches(batch.sparkSession, counts_path, FILE_DAY_SCHEMA)
        new = new_lines(batch, batch_id, log)
        write_batch_partition(batch.groupBy("annonce_id").agg(F.min("jour").alias("jour")), batch_id, seen_path)
        write_batch_partition(new.groupBy("fichier", "jour").agg(_last_line(), F.count(F.lit(1)).alias("n_lignes")), batch_id, counts_path)

    q = _start(lines.writeStream.foreachBatch(sink), paths, available_now)
    if available_now:
        run_to_end(q)
    return q


def daily_new_listings_result(spark: SparkSession, landing_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    paths = paths or StreamPaths(spark, landing_dir, "daily_new_listings")
    lines = read_batches(spark, paths.sub("counts"), FILE_DAY_SCHEMA)
    per_day = lines.groupBy("jour").agg(F.sum("n_lignes").alias("n_lignes"))
    seen = read_batches(spark, paths.sub("first_seen"), FIRST_SEEN_SCHEMA)
    new = seen.groupBy("annonce_id").agg(F.min("jour").alias("jour")).groupBy("jour").agg(F.count(F.lit(1)).alias("n_nouveaux"))
    out = per_day.join(new, "jour", "left")
    return out.select("jour", "n_lignes", F.coalesce("n_nouveaux", F.lit(0)).cast("long").alias("n_nouveaux"))


# ---------------------------------------------------------------- monthly city counts

CITY_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("fichier", T.StringType()),
        T.StructField("derniere_ligne", T.LongType()),
        T.StructField("statut", T.StringType()),
        T.StructField("ville", T.StringType()),
        T.StructField("mois", T.DateType()),
        T.StructField("n", T.LongType()),
    ]
)


def monthly_city_counts_stream(spark: SparkSession, landing_dir: str, aliases: DataFrame, available_now: bool = True,
                               files_per_batch: int = DEFAULT_FILES_PER_BATCH, paths: StreamPaths | None = None):
    """Listing counts per normalised city and publication month. Dated lines
    without a city, or published more than 30 days before their file arrived,
    are counted apart (``statut = 'tardif'``). Each micro-batch logs the
    counts of its new lines; the log also tells which lines are done."""
    from immostar.operators.lookup import map_values

    paths = paths or StreamPaths(spark, landing_dir, "monthly_city_counts")
    lines = read_deliveries(spark, landing_dir, files_per_batch).select("fichier", "ligne", "recu_le", "ville", "date_publication")
    log_path = paths.sub("counts")

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = new_lines(batch, batch_id, read_batches(batch.sparkSession, log_path, CITY_COUNT_SCHEMA))
        new = map_values(new, normalize_text("ville"), aliases.select("alias", "ville"), "_ville")
        d = parse_ymd("date_publication")
        counted = F.col("_ville").isNotNull() & (F.datediff(utc_date("recu_le"), d) <= LATE_AFTER_DAYS)
        rows = new.where(d.isNotNull()).select(
            "fichier",
            "ligne",
            F.when(counted, F.lit("compte")).otherwise(F.lit("tardif")).alias("statut"),
            F.col("_ville").alias("ville"),
            month_start(d).alias("mois"),
        )
        counts = rows.groupBy("fichier", "statut", "ville", "mois").agg(_last_line(), F.count(F.lit(1)).alias("n"))
        write_batch_partition(counts, batch_id, log_path)

    q = _start(lines.writeStream.foreachBatch(sink), paths, available_now)
    if available_now:
        run_to_end(q)
    return q


def monthly_city_counts_result(spark: SparkSession, landing_dir: str, paths: StreamPaths | None = None, statut: str = "compte") -> DataFrame:
    """Count per (city, month); ``statut="tardif"`` gives the side output of
    lines left out, those without a city under a NULL city."""
    paths = paths or StreamPaths(spark, landing_dir, "monthly_city_counts")
    log = read_batches(spark, paths.sub("counts"), CITY_COUNT_SCHEMA)
    return log.where(F.col("statut") == statut).groupBy("ville", "mois").agg(F.sum("n").alias("n"))


# ---------------------------------------------------------------- quality monitor

MONITOR_SCHEMA = T.StructType(
    [
        T.StructField("fichier", T.StringType()),
        T.StructField("derniere_ligne", T.LongType()),
        T.StructField("jour", T.DateType()),
        T.StructField("n_lignes", T.LongType()),
        T.StructField("n_prix_absents", T.LongType()),
        T.StructField("n_prix_illisibles", T.LongType()),
        T.StructField("n_dates_illisibles", T.LongType()),
    ]
)


def raw_quality_monitor_stream(spark: SparkSession, landing_dir: str, available_now: bool = True,
                               files_per_batch: int = DEFAULT_FILES_PER_BATCH, paths: StreamPaths | None = None):
    """Per UTC arrival day: lines, missing prices, unreadable prices and
    unreadable dates, for alerting. Each micro-batch logs the counts of its
    new files; the log also tells which files are done."""
    paths = paths or StreamPaths(spark, landing_dir, "raw_quality_monitor")
    lines = read_deliveries(spark, landing_dir, files_per_batch).select("fichier", "ligne", "recu_le", "prix", "date_publication")
    log_path = paths.sub("counts")
    prix_absent = F.col("prix").isNull() | is_na_token("prix")
    date_present = F.col("date_publication").isNotNull() & ~is_na_token("date_publication")

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = new_lines(batch, batch_id, read_batches(batch.sparkSession, log_path, MONITOR_SCHEMA))
        counts = new.groupBy("fichier", utc_date("recu_le").alias("jour")).agg(
            _last_line(),
            F.count(F.lit(1)).alias("n_lignes"),
            F.count_if(prix_absent).alias("n_prix_absents"),
            F.count_if(~prix_absent & ~is_plain_decimal("prix")).alias("n_prix_illisibles"),
            F.count_if(date_present & parse_ymd("date_publication").isNull()).alias("n_dates_illisibles"),
        )
        write_batch_partition(counts, batch_id, log_path)

    q = _start(lines.writeStream.foreachBatch(sink), paths, available_now)
    if available_now:
        run_to_end(q)
    return q


def raw_quality_monitor_result(spark: SparkSession, landing_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    paths = paths or StreamPaths(spark, landing_dir, "raw_quality_monitor")
    log = read_batches(spark, paths.sub("counts"), MONITOR_SCHEMA)
    return log.groupBy("jour").agg(*[F.sum(c).alias(c) for c in MONITOR_SCHEMA.fieldNames()[3:]])


# ---------------------------------------------------------------- price change events

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("annonce_id", T.StringType()),
        T.StructField("fichier", T.StringType()),
        T.StructField("ligne", T.LongType()),
        T.StructField("recu_le", T.TimestampType()),
        T.StructField("ancien_prix", T.DoubleType()),
        T.StructField("nouveau_prix", T.DoubleType()),
    ]
)
FILE_SCHEMA = T.StructType([T.StructField("fichier", T.StringType()), T.StructField("derniere_ligne", T.LongType())])
LAST_PRICE_SCHEMA = T.StructType(
    [
        T.StructField("annonce_id", T.StringType()),
        T.StructField("recu_le", T.TimestampType()),
        T.StructField("fichier", T.StringType()),
        T.StructField("ligne", T.LongType()),
        T.StructField("prix", T.DoubleType()),
    ]
)


def price_change_events_of_batch(lines: DataFrame, previous: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Events of one batch of priced lines (each line once) given the last
    known price per id before the batch. Returns ``(events, last prices of
    the batch)``. Every window is bounded: within one (id, file), then over
    an id's files in the batch. Ids with one line in the batch need neither."""
    seg = ["annonce_id", "recu_le", "fichier"]
    repeated, lone = split_repeated(lines, ["annonce_id"])
    repeated = repeated.withColumn("_prev", F.lag("prix").over(Window.partitionBy(*seg).orderBy("ligne")))
    files = repeated.groupBy(*seg).agg(
        F.min(F.struct("ligne", "prix")).alias("_first"), F.max(F.struct("ligne", "prix")).alias("_last")
    )
    by_id = Window.partitionBy("annonce_id").orderBy("recu_le", "fichier")
    files = files.withColumn("_prev_file", F.lag(F.col("_last.prix")).over(by_id))
    starts = files.select(*seg, "_first.ligne", "_first.prix", "_prev_file").unionByName(
        lone.select(*seg, "ligne", "prix", F.lit(None).cast("double").alias("_prev_file"))
    )
    starts = starts.join(previous.select("annonce_id", F.col("prix").alias("_prev_batch")), "annonce_id", "left")
    line = [*seg, "ligne", "prix"]
    compared = starts.select(*line, F.coalesce("_prev_file", "_prev_batch").alias("_prev")).unionByName(repeated.select(*line, "_prev"))
    events = compared.where(F.col("_prev") != F.col("prix")).select(
        "annonce_id", "fichier", "ligne", "recu_le", F.col("_prev").alias("ancien_prix"), F.col("prix").alias("nouveau_prix")
    )
    lasts = dedup_last(lines.select("annonce_id", *ORDER, "prix"), ["annonce_id"], ORDER)
    return events, lasts


def price_change_events_stream(spark: SparkSession, landing_dir: str, available_now: bool = True,
                               files_per_batch: int = DEFAULT_FILES_PER_BATCH, paths: StreamPaths | None = None):
    """An event each time a listing reappears with a different price than its
    previous priced line. A table keeps the last price per id; a log names
    the lines that are done, so a file delivered again makes no event twice. A file
    that arrives late is compared with the prices known when it arrives."""
    paths = paths or StreamPaths(spark, landing_dir, "price_change_events")
    raw = read_deliveries(spark, landing_dir, files_per_batch)
    events_path, files_path = paths.sub("events"), paths.sub("files")

    def sink(batch: DataFrame, batch_id: int) -> None:
        sess = batch.sparkSession
        prices = StateTable(sess, paths.sub("last_prices"), LAST_PRICE_SCHEMA)
        new = new_lines(batch, batch_id, read_batches(sess, files_path, FILE_SCHEMA))
        lines = type_raw_columns(new).select("annonce_id", *ORDER, "prix").where(F.col("prix").isNotNull()).persist()
        # Most known prices are of ids that the batch does not name: they are copied as they are.
        ids = lines.select("annonce_id").distinct()
        named, others = split_noted(prices.before(batch_id), ["annonce_id"], ids.select(F.xxhash64("annonce_id").alias("_h")))
        events, lasts = price_change_events_of_batch(lines, named)
        write_batch_partition(events, batch_id, events_path)
        prices.replace(others.unionByName(named.join(ids, "annonce_id", "left_anti")).unionByName(lasts), batch_id)
        write_batch_partition(lines.groupBy("fichier").agg(_last_line()), batch_id, files_path)
        lines.unpersist()

    q = _start(raw.writeStream.foreachBatch(sink), paths, available_now)
    if available_now:
        run_to_end(q)
    return q


def price_change_events_result(spark: SparkSession, landing_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    paths = paths or StreamPaths(spark, landing_dir, "price_change_events")
    return read_batches(spark, paths.sub("events"), EVENT_SCHEMA).select(*EVENT_SCHEMA.fieldNames())
