"""Corpus jobs over the ``documents``, ``labels``, ``pages`` and ``embeddings`` tables.

Each takes the session and the folder that holds the tables, reads whole
tables, and returns one row per document, page or result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekiln.core import checkpoint_table, col, unique_name
from tablekiln.sources.tables import read_table

from . import bpe, codes, infill, langid, neardup, packing, pages, quality, secrets, sharding, toxicity, urls, vectors

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SHARDS = [f"shard-{i:03d}" for i in range(64)]
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}
BLOCKED_TERMS = ["adult", "ads", "bets", "casino", "pills", "porn", "spam", "xxx"]


def _checksum_part(parts: int):
    """A fixed part of the documents by the CRC-32 of the id's text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, the probability
    that it is good text, and whether to keep it."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    counted = checkpoint_table(docs.select("doc_id", quality.measures(F.col("text")).alias("counts")))
    return quality.judge(counted, quality.fit(counted, "counts"), "counts").select("doc_id", "counts.*", "quality.*")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, on four-word shingles;
    the document with the smallest id of each group is kept."""
    return neardup.near_duplicates(read_table(spark, base_dir, "documents"), length=4)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The probability that each document is toxic. A quarter of the documents
    is held out from the labels the model learns from."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text") \
        .withColumn("held_out", F.coalesce(_checksum_part(4) == 2, F.lit(False)))
    labels = read_table(spark, base_dir, "labels").where(~F.coalesce(_checksum_part(4) == 2, F.lit(False)))
    model = toxicity.fit(docs, labels)
    return model.score(docs).select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training sequence and position of every piece of every document.
    Documents with the same text are one duplicate cluster."""
    return _pack(spark, read_table(spark, base_dir, "documents"))


def _pack(spark: SparkSession, docs: DataFrame) -> DataFrame:
    size = bpe.token_count(F.col("text"), bpe.share_ranks(spark, VOCABULARY))
    return packing.pack(docs.select("doc_id", "source", size.alias("n_tokens"),
                                    F.xxhash64(F.when(F.col("text") != "", F.lower("text"))).alias("cluster")))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    rows = read_table(spark, base_dir, "pages").select("page_id", "url", pages.extract(F.col("html")).alias("text"))
    return rows.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    table = read_table(spark, base_dir, "embeddings").select("vec_id", "embedding")
    return vectors.nearest(table, table.where("vec_id % 20 = 0"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document among 64."""
    docs = read_table(spark, base_dir, "documents")
    slot, shard = unique_name(docs, "slot"), unique_name(docs, "shard")
    return sharding.place(docs, "doc_id", SHARDS, slot_name=slot, shard_name=shard) \
        .select("doc_id", F.col(slot).alias("slot"), F.col(shard).alias("shard"))


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text
    decoded from them."""
    shared = bpe.share_ranks(spark, VOCABULARY)
    return read_table(spark, base_dir, "documents") \
        .select("doc_id", bpe.round_trip(F.col("text"), shared).alias("t")).select("doc_id", "t.*")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether to crawl each page: by the longest rule that fits its URL, and
    else by whether its host belongs to a site with an unwanted term."""
    table = read_table(spark, base_dir, "pages").select("page_id", "url")
    return urls.judge(table, URL_RULES, urls.hosts_with_terms(table, BLOCKED_TERMS))


def blocked_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the delivered block list covers each page, and by which entry."""
    return urls.blocked_by_list(read_table(spark, base_dir, "pages"), read_table(spark, base_dir, "blocked_urls"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document. A third of the documents is held out
    from those whose language the model learns from."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang") \
        .withColumn("held_out", F.coalesce(_checksum_part(3) == 1, F.lit(False)))
    profiles = langid.fit(docs.where("not held_out"))
    return langid.identify(docs, profiles).select("doc_id", "held_out", "language.*")


def infill_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each document is rearranged for fill-in-the-middle training, with
    digests of the result and of the text restored from it."""
    made = infill.rearrange(read_table(spark, base_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(infill.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The credentials in every document: counts and a digest of those known by
    their form alone, and all spans, those proven by a checksum included."""
    found = read_table(spark, base_dir, "documents").select("doc_id", secrets.spans(F.col("text")).alias("found"))
    by_form = ("assign", "access", "hex")
    return found.select(
        "doc_id", *[F.expr(f"cast(size(filter(found, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in by_form],
        F.sha2(secrets.listed(F.filter("found", lambda s: s["kind"].isin(*by_form))), 256).alias("base_sha256"),
        secrets.listed(F.col("found")).alias("spans"))


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The code of every vector, how far it is from what the code stands for, and
    the sum of that over the vectors with its label."""
    table = read_table(spark, base_dir, "embeddings").select("vec_id", "embedding", "label")
    model = codes.fit(table)
    return codes.with_group_error(model.encode(table, keep=["vec_id", "label"]), "label") \
        .select("vec_id", "code", "error", "label_error", F.lit(model.digest()).alias("codebooks_sha256"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents whose text is in a recognisable language.

    A fifth of the texts is kept out of the language profiles and shows how
    well a text fits languages that are not its own; it must fit better to stay. Where no language can be learned, every
    text with a letter stays, and so does one labelled with a language that
    has no profile.
    """
    name = unique_name(docs, "language")
    kept_out = F.coalesce(F.pmod(F.xxhash64("text"), F.lit(5)) == 0, F.lit(False))
    profiles = langid.fit(docs.where(~kept_out))
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    lows = langid.lowest_scores(docs.where(kept_out & F.col("lang").isin(*profiles)), profiles)
    low = F.array(*map(F.lit, lows))[langid.length_band()]
    return langid.identify(docs, profiles, name=name) \
        .where(F.col(f"{name}.lang_pred") != langid.UNKNOWN) \
        .where((F.col(f"{name}.score") >= low) | F.coalesce(~F.col("lang").isin(*profiles), F.lit(False))) \
        .select(*map(col, docs.columns))


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that the quality rules keep."""
    counts = unique_name(docs, "counts")
    counted = docs.withColumn(counts, quality.measures(F.col("text")))
    verdict = unique_name(counted, "verdict")
    return quality.judge(counted, quality.fit(counted, counts), counts, verdict) \
        .where(F.col(f"{verdict}.kept")).select(*map(col, docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, on five-word shingles.

    Rows with the same id and text are one document, of which one row stays.
    Different texts that share an id, or have none, are judged each by itself.
    """
    key = unique_name(docs, "text_key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    copies = checkpoint_table(neardup.near_duplicates(keyed, doc_id=key).where("not kept")
                              .select(F.col("doc_id").alias(key)).distinct())
    return keyed.dropDuplicates([key]).join(copies, key, "left_anti").select(*map(col, docs.columns))


def pack_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The training sequence and position of every piece of the documents."""
    return _pack(spark, docs)
