"""Streaming the review feed into ratings, a quarantine, codes and reviews.

Feed deliveries (feed_id, received_at, source, payload) are read as a file
stream. Each micro-batch is parsed under the declared record schema and
split into:

* ``ratings``     -- valid records (non-empty string ids, whole stars 1..5);
* ``quarantine``  -- every document or record that yields no valid rating,
                     with its reason;
* ``dictionary``  -- (optional) codes for ids new to the stored dictionaries,
                     M+1.. after the largest stored code, never changed later;
* ``coded``       -- (optional) valid ratings with both ids coded;
* ``reviews``     -- (optional) valid records appended to a review folder;
* ``current``     -- (optional) the latest rating of each pair in the batch.

Every output of micro-batch N is written to its own ``batch_id=N`` folder in
overwrite mode, so a batch replayed after a restart rewrites exactly what it
wrote before; together with the stream checkpoint nothing is lost or
repeated. Dictionary tables only ever gain folders: a merge by insertion,
never a rewrite. Late records count like any other: no watermark drops rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec import schemas
from sparkrec.config import checkpointed
from sparkrec.operators.dictionary import dense_codes
from sparkrec.operators.history import latest_ratings
from sparkrec.operators.skew import count_heavy_keys, salted_join
from sparkrec.sources import files
from sparkrec.sources.review_json import DOC_OK, classify_documents, explode_records

MAX_FILES_PER_TRIGGER = 1000

MISSING_ID = "missing_id"
BAD_STARS = "bad_stars"

USER = "user"
BUSINESS = "business"


def _non_empty_string(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def valid_ids() -> Column:
    return _non_empty_string(F.col("user_id")) & _non_empty_string(F.col("business_id"))


def valid_stars() -> Column:
    s = F.col("stars")
    return s.isNotNull() & (s == F.floor(s)) & (s >= F.lit(1.0)) & (s <= F.lit(5.0))


def record_reason() -> Column:
    """Null for a valid record, else why it yields no rating."""
    return F.when(~valid_ids(), F.lit(MISSING_ID)).when(~valid_stars(), F.lit(BAD_STARS))


def split_classified(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid records, quarantine rows) from ``classify_documents`` output.

    Valid records carry feed_id, record_index, received_at, the nine review
    fields and rating. Quarantine rows are feed_id, record_index, reason,
    payload.
    """
    bad_docs = classified.filter(F.col("doc_status") != DOC_OK).select(
        "feed_id", F.lit(None).cast("int").alias("record_index"), F.col("doc_status").alias("reason"), "payload"
    )
    records = explode_records(classified, ["feed_id", "received_at", "payload"]).withColumn("reason", record_reason())
    valid = records.filter(F.col("reason").isNull()).drop("reason").withColumn("rating", F.col("stars").cast("float"))
    bad_records = records.filter(F.col("reason").isNotNull()).select("feed_id", "record_index", "reason", "payload")
    return valid.drop("payload"), bad_docs.unionByName(bad_records)


def split_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid records, quarantine rows) of a feed table or micro-batch."""
    return split_classified(classify_documents(feed.select("feed_id", "received_at", "payload"), "payload"))


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source can watch.

    A folder is watched as is; a single file becomes a glob matching only it.
    """
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(fs_path) and fs.getFileStatus(fs_path).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


@dataclass
class FeedPipeline:
    """One restartable streaming pipeline over a feed source.

    ``state`` holds the checkpoint and output tables. With ``users`` and
    ``businesses`` (stored dictionaries) new ids are coded and coded ratings
    written; with ``review_folder`` valid records are appended there; with
    ``keep_current`` each pair's latest ratings are kept.
    """

    spark: SparkSession
    source: str
    state: str
    users: DataFrame | None = None
    businesses: DataFrame | None = None
    review_folder: str | None = None
    keep_current: bool = False
    # Bounds a micro-batch (and so the ids one batch looks up), also when a
    # restart finds a large backlog.
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
    _stored_tops: dict | None = field(default=None, init=False, repr=False)

    # ------------------------------------------------------------ tables
    def table(self, name: str) -> str:
        return f"{self.state}/{name}"

    def read_table(self, name: str, schema: str) -> DataFrame:
        path = self.table(name)
        if not files.exists(self.spark, path) or not files.list_names(self.spark, path):
            return self.spark.createDataFrame([], schema + ", batch_id bigint")
        return self.spark.read.option("basePath", path).schema(schema + ", batch_id bigint").parquet(path)

    def ratings(self) -> DataFrame:
        return self.read_table("ratings", RATINGS_SCHEMA)

    def quarantine(self) -> DataFrame:
        return self.read_table("quarantine", QUARANTINE_SCHEMA)

    def coded(self) -> DataFrame:
        return self.read_table("coded", CODED_SCHEMA)

    def current(self) -> DataFrame:
        """Every pair's latest rating in the deliveries so far.

        Batches only add their own latest ones; which of them stands does not
        depend on their order, so a late or replayed batch displaces nothing newer.
        """
        return latest_ratings(self.read_table("current", CURRENT_SCHEMA))

    def new_codes(self) -> DataFrame:
        return self.read_table("dictionary", DICTIONARY_SCHEMA)

    def dictionary(self) -> DataFrame:
        """Stored rows (is_new false) and every code given by the stream."""
        stored = self._stored_codes().withColumn("is_new", F.lit(False))
        new = self.new_codes().select("kind", "id", "code", F.lit(True).alias("is_new"))
        return stored.unionByName(new)

    def _stored_codes(self) -> DataFrame:
        u = self.users.select(F.lit(USER).alias("kind"), F.col("user_id").alias("id"), F.col("user_map_id").cast("int").alias("code"))
        b = self.businesses.select(
            F.lit(BUSINESS).alias("kind"), F.col("business_id").alias("id"), F.col("business_map_id").cast("int").alias("code")
        )
        return u.unionByName(b)

    # ------------------------------------------------------------ running
    def _writer(self):
        reader = self.spark.readStream.schema(schemas.REVIEW_FEED)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        stream = reader.parquet(stream_source_path(self.spark, self.source))
        return stream.writeStream.foreachBatch(self._process).option("checkpointLocation", self.table("checkpoint"))

    def run(self, timeout_seconds: float | None = None) -> None:
        """Process everything available now, then stop (restartable)."""
        query = self._writer().trigger(availableNow=True).start()
        if timeout_seconds is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout_seconds):
            query.stop()
            raise TimeoutError("feed stream did not finish in time")
        if query.exception() is not None:
            raise query.exception()

    def start(self, interval: str = "1 minute"):
        """Run continuously, one micro-batch per ``interval``; returns the
        StreamingQuery (stop it to end; a later start resumes where it was)."""
        return self._writer().trigger(processingTime=interval).start()

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.table(name)}/batch_id={batch_id}")

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        classified = classify_documents(batch.select("feed_id", "received_at", "payload"), "payload").persist()
        valid, quarantined = split_classified(classified)
        valid = valid.persist()
        self._write(valid.select(*RATINGS_COLUMNS), "ratings", batch_id)
        self._write(quarantined.select(*QUARANTINE_COLUMNS), "quarantine", batch_id)
        if self.users is not None and self.businesses is not None:
            self._code_batch(valid, batch_id)
        if self.review_folder is not None:
            appended = valid.select(
                "review_id", "user_id", "business_id", F.col("stars").cast("double").alias("stars"),
                "useful", "funny", "cool", "text", "date",
            )
            appended.write.mode("overwrite").parquet(f"{self.review_folder}/feed_batch={batch_id}")
        if self.keep_current:
            self._write(latest_ratings(valid), "current", batch_id)
        valid.unpersist()
        classified.unpersist()

    def _stored_top_codes(self) -> dict:
        """Largest stored code per kind (one aggregate per pipeline run)."""
        if self._stored_tops is None:
            rows = self._stored_codes().groupBy("kind").agg(F.max("code").alias("m")).collect()
            self._stored_tops = {r["kind"]: r["m"] for r in rows}
        return self._stored_tops

    def _top_codes_before(self, batch_id: int) -> dict:
        """Largest code per kind given before ``batch_id``.

        Each batch records its high-water marks in a small table, so a batch
        reads those of the last one instead of scanning the whole dictionary.
        """
        tops = {USER: None, BUSINESS: None}
        tops.update(self._stored_top_codes())
        batches = [int(n.split("=")[1]) for n in files.list_names(self.spark, self.table("top_codes")) if "=" in n]
        if earlier := [b for b in batches if b < batch_id]:
            marks = self.spark.read.schema(TOP_CODES_SCHEMA).parquet(f"{self.table('top_codes')}/batch_id={max(earlier)}")
            tops.update({r["kind"]: r["code"] for r in marks.collect() if r["code"] is not None})
        return tops

    def _code_batch(self, valid: DataFrame, batch_id: int) -> None:
        """Give new ids codes after every code known before this batch, then
        code the batch's ratings.

        Only dictionary rows whose id occurs in the batch are looked at: the
        batch's distinct ids (bounded by the trigger size) semi-join the
        dictionary, so the dictionary is scanned but never shuffled whole.
        """
        earlier = self.new_codes().filter(F.col("batch_id") < F.lit(batch_id)).select("kind", "id", "code")
        known = self._stored_codes().unionByName(earlier)
        tops = self._top_codes_before(batch_id)
        batch_codes, fresh, marks = [], [], []
        for kind, column in ((USER, "user_id"), (BUSINESS, "business_id")):
            ids = valid.select(F.col(column).alias("id")).distinct()
            hits = known.filter(F.col("kind") == kind).join(ids, "id", "left_semi").select("id", "code")
            unseen = ids.join(hits.select("id"), "id", "left_anti")
            top = tops.get(kind)
            start = 0 if top is None else int(top) + 1
            new = checkpointed(dense_codes(unseen, "id", "code", start=start))
            fresh.append(new.select(F.lit(kind).alias("kind"), "id", "code"))
            count_new = new.count()
            marks.append((kind, start + count_new - 1 if count_new else top))
            batch_codes.append(hits.unionByName(new.select("id", "code")))
        new_codes = fresh[0].unionByName(fresh[1])
        if not new_codes.isEmpty():
            self._write(new_codes, "dictionary", batch_id)
        self._write(self.spark.createDataFrame(marks, TOP_CODES_SCHEMA), "top_codes", batch_id)
        user_codes = batch_codes[0].select(F.col("id").alias("user_id"), F.col("code").alias("user_map_id"))
        business_codes = batch_codes[1].select(F.col("id").alias("business_id"), F.col("code").alias("business_map_id"))
        coded = salted_join(valid, user_codes, "user_id", count_heavy_keys(valid, "user_id"))
        coded = salted_join(coded, business_codes, "business_id", count_heavy_keys(valid, "business_id"))
        missing = F.col("user_map_id").isNull() | F.col("business_map_id").isNull()
        coded = coded.withColumn(
            "user_map_id",
            F.when(missing, F.raise_error(F.lit("a feed id has no code after the dictionary update"))).otherwise(F.col("user_map_id")),
        )
        self._write(coded.select(*CODED_COLUMNS), "coded", batch_id)


RATINGS_COLUMNS = ["feed_id", "record_index", "received_at", "review_id", "user_id", "business_id", "rating", "date"]
RATINGS_SCHEMA = (
    "feed_id bigint, record_index int, received_at timestamp, review_id string, user_id string, "
    "business_id string, rating float, date string"
)
QUARANTINE_COLUMNS = ["feed_id", "record_index", "reason", "payload"]
QUARANTINE_SCHEMA = "feed_id bigint, record_index int, reason string, payload string"
CODED_COLUMNS = ["feed_id", "record_index", "user_map_id", "business_map_id", "rating"]
CODED_SCHEMA = "feed_id bigint, record_index int, user_map_id int, business_map_id int, rating float"
CURRENT_SCHEMA = "user_id string, business_id string, rating float, date string"
DICTIONARY_SCHEMA = "kind string, id string, code int"
TOP_CODES_SCHEMA = "kind string, code int"


def unknown_feed_ids(valid: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """(kind, id, records, first_received_at) for ids the dictionaries lack.

    Counts are pre-aggregated per id before any join, so a very busy id
    costs one partial aggregate per task rather than a hot partition.
    """
    parts = []
    for kind, column, dictionary in ((USER, "user_id", users), (BUSINESS, "business_id", businesses)):
        per_id = valid.groupBy(F.col(column).alias("id")).agg(
            F.count(F.lit(1)).alias("records"), F.min("received_at").alias("first_received_at")
        )
        unknown = per_id.join(dictionary.select(F.col(column).alias("id")), "id", "left_anti")
        parts.append(unknown.select(F.lit(kind).alias("kind"), "id", F.col("records").cast("long"), "first_received_at"))
    return parts[0].unionByName(parts[1])
