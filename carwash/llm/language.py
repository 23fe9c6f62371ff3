"""Name the language of texts by how well they compress.

For each language, texts in it become the raw content of a zstandard
dictionary. A text is cut into blocks, every block is compressed with each
dictionary, and the language with the fewest bytes over all blocks wins: its
words are in the dictionary already. If the runner-up needs hardly more, the
answer is marked as not sure.

Dictionaries are learned from at most ``LEARN_TEXTS`` texts for each language,
chosen by hash, with a piece of each; every text is classified whole.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField

from carwash.llm.frames import derive

LEARN_TEXTS = 400
LEARN_LENGTH = 1000  # characters of one text at most, so that no single text fills a dictionary
DICTIONARY_BYTES = 110_000
BLOCK = 4096
MARGIN = 0.01  # of the bytes; below it, the answer is not sure
SHARPNESS = 40.0
UNDETERMINED = "und"
#: Lazy matching of four bytes and more: words are short, and the default
#: levels that are as fast only match five.
COMPRESSION = {
    "window_log": 17, "hash_log": 17, "chain_log": 17, "search_log": 4, "min_match": 4, "target_length": 8,
    "strategy": zstandard.STRATEGY_LAZY, "write_content_size": False, "write_checksum": False, "write_dict_id": False,
}
_STEPS = 1 << 20

FIELDS = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("sure", BooleanType())]


def _content(pieces: list[bytes]) -> bytes:
    """All pieces, the long ones cut to one length at which they fit into a dictionary."""
    room, size = DICTIONARY_BYTES, LEARN_LENGTH * 4
    for i, length in enumerate(sorted(map(len, pieces))):
        share = room // (len(pieces) - i) - 1
        if length > share:
            size = share
            break
        room -= length + 1
    return b"\n".join(piece[:size] for piece in pieces)


def learn_dictionaries(texts: DataFrame) -> dict[str, bytes]:
    """Dictionary content by language, from ``text`` and ``lang`` where both are
    set: about ``LEARN_TEXTS`` texts of each language, those with the smallest
    hashes. Each gives a piece from a place that its hash decides. Copies of a
    text count once."""
    labelled = texts.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, int(_STEPS * LEARN_TEXTS / n) + 1)])
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - LEARN_LENGTH, F.lit(0)) + 1) + 1
    piece = F.lower(F.substring("text", start.cast("int"), F.lit(LEARN_LENGTH)))
    chosen = (
        labelled.where(F.pmod(F.xxhash64("text"), F.lit(_STEPS)) < F.element_at(share, F.col("lang")))
        .select("lang", F.xxhash64("text").alias("hash"), piece.alias("piece")).distinct().collect()
    )
    own = {lang: [] for lang in counts}
    for r in sorted(chosen, key=lambda r: (r.hash, r.piece)):
        own[r.lang].append(r.piece.encode())
    return {lang: _content(pieces) for lang, pieces in own.items() if any(pieces)}


class Classifier:
    """Compressors with one dictionary for each language."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.languages = sorted(dictionaries)
        self.compressors = []
        parameters = zstandard.ZstdCompressionParameters(**COMPRESSION)
        for lang in self.languages:
            content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(compression_params=parameters)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=content, compression_params=parameters))

    def __call__(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the margin is wide enough."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        data = text.lower().encode()
        blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
        sizes = np.array([sum(len(c.compress(b)) for b in blocks) for c in self.compressors], float)
        best = int(np.argmin(sizes))
        excess = sizes / sizes[best] - 1
        margin = np.partition(excess, 1)[1] if len(excess) > 1 else 1.0
        return self.languages[best], float(1 / np.exp(-SHARPNESS * excess).sum()), bool(margin >= MARGIN)


_classifiers: dict[int, Classifier] = {}


def identify(texts: DataFrame, dictionaries: dict[str, bytes], text: str = "text") -> DataFrame:
    """``texts`` with ``lang_pred``, ``score`` and ``sure`` in place of the text.

    A null text or one without a letter is ``und`` with score 0. Ties go to the
    language that comes first by name. Without dictionaries all are ``und``. A
    result column whose name the texts use gets an underscore."""
    shared = texts.sparkSession.sparkContext.broadcast(dictionaries)

    def compute(column: pa.Array) -> list[pa.Array]:
        key = id(shared.value)
        if key not in _classifiers:
            _classifiers.clear()
            _classifiers[key] = Classifier(shared.value)
        found = [_classifiers[key](t.as_py()) for t in column]
        kinds = (pa.string(), pa.float64(), pa.bool_())
        return [pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)]

    return derive(texts, text, FIELDS, compute)


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang", held_out.alias("held_out"))
    dictionaries = learn_dictionaries(documents.where("NOT held_out"))
    return identify(documents.select("doc_id", "held_out", "text"), dictionaries)
