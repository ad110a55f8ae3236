"""Language identification by compression.

A text is compressed once per language with a zstandard encoder that starts
from sample text of that language; the language whose encoder needs the fewest
bytes wins.  When the runner-up is nearly as small, the answer is marked as not
accepted.

Texts are cut into windows of ``WINDOW`` bytes so that a long text leans on the
dictionary throughout, not on its own beginning; every window counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard as zstd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffscope.llm.workers import leaves_no_memory

UNDETERMINED = "und"
WINDOW = 2048
# Sample of each language: at most so many texts, and so many characters from the middle of each.
SAMPLE_TEXTS = 512
SAMPLE_CHARS = 256
# Least share of the runner-up's bytes that the winner must save.
MIN_MARGIN = 0.005
# Two searches per language: the first is sharper on long texts, the second on short ones.
STRATEGIES = (zstd.STRATEGY_FAST, zstd.STRATEGY_DFAST)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def learn_samples(
    labelled: DataFrame, text: str = "text", lang: str = "lang",
    texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS,
) -> dict[str, bytes]:
    """Sample text of each language in ``labelled``: ``{lang: bytes}``.

    The sample is bounded by ``texts`` and ``chars`` and is the same at every
    run: texts are taken in the order of their hash.  Rows without a language,
    a text or a letter teach nothing; without labelled rows the result is empty.
    """
    usable = labelled.where(F.col(lang).isNotNull() & has_letter(F.col(text)))
    # Copies count once, or a text with many of them could leave its language without a sample.
    counts = usable.groupBy(F.col(lang).alias("lang")).agg(F.approx_count_distinct(F.xxhash64(text), 0.02).alias("texts")).collect()
    middle = F.greatest(F.lit(1), F.floor((F.length(text) - chars) / 2) + 1).cast("int")
    order = F.xxhash64(text)
    # Twice the wanted share of each language, so that enough texts fall under the bound.
    share = F.lit(0.0)
    for row in counts:
        share = F.when(F.col(lang) == row["lang"], min(1.0, (2 * texts + 50) / max(row["texts"], 1))).otherwise(share)
    rows = (
        usable.withColumn("__order", order)
        .where(F.col("__order") / F.lit(2.0**64) + 0.5 <= share)
        .select(F.col(lang).alias("lang"), "__order", F.substring(F.col(text), middle, F.lit(chars)).alias("piece"))
        .distinct()
        .collect()
    )
    pieces: dict[str, list] = {row["lang"]: [] for row in counts}
    for row in sorted(rows, key=lambda r: (r["__order"], r["piece"])):
        pieces[row["lang"]].append(row["piece"])
    return {lang_: "\n".join(p[:texts]).lower().encode() for lang_, p in sorted(pieces.items())}


def encoders(samples: dict[str, bytes]) -> dict[str, list[zstd.ZstdCompressor]]:
    """Encoders that start from each language's sample."""
    made = {}
    for lang, sample in samples.items():
        made[lang] = []
        for strategy in STRATEGIES:
            parameters = zstd.ZstdCompressionParameters(
                window_log=18, hash_log=17, chain_log=16, search_log=3, min_match=4, target_length=16,
                strategy=strategy, write_content_size=False, write_dict_id=False,
            )
            sample_dict = zstd.ZstdCompressionDict(sample, dict_type=zstd.DICT_TYPE_RAWCONTENT)
            sample_dict.precompute_compress(compression_params=parameters)
            made[lang].append(zstd.ZstdCompressor(dict_data=sample_dict, compression_params=parameters))
    return made


def closest(text: str, by_lang: dict[str, list[zstd.ZstdCompressor]]) -> tuple[str, float]:
    """The language that encodes ``text`` smallest, and the share of bytes it saves on the next.

    Equal sizes go to the first language by name, with a margin of 0.
    """
    data = text.lower().encode()
    windows = [data[i : i + WINDOW] for i in range(0, len(data), WINDOW)]
    sizes = sorted((sum(len(e.compress(w)) for e in made for w in windows), lang) for lang, made in by_lang.items())
    if len(sizes) < 2:
        return sizes[0][1], 1.0
    return sizes[0][1], 1.0 - sizes[0][0] / sizes[1][0]


def identify_language(
    docs: DataFrame, samples: dict[str, bytes], text: str = "text", min_margin: float = MIN_MARGIN,
    out: tuple[str, str, str] = ("lang_pred", "score", "accepted"),
) -> DataFrame:
    """Add the predicted language, its margin (0 to 1) and whether it is accepted.

    A null text, a text without letters, or an empty ``samples`` gives ``und``,
    0 and false.  Columns of ``docs`` named as in ``out`` are replaced.
    """

    @F.pandas_udf("lang string, margin double")
    @leaves_no_memory
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        by_lang = encoders(samples)
        for batch in batches:
            found = [closest(t, by_lang) if t is not None and by_lang else (UNDETERMINED, 0.0) for t in batch]
            yield pd.DataFrame(found, columns=["lang", "margin"])

    spare = "__language"
    known = F.col(f"{spare}.lang") != UNDETERMINED
    return (
        docs.withColumn(spare, predict(F.when(has_letter(F.col(text)), F.col(text))))
        .withColumns({out[0]: F.col(f"{spare}.lang"), out[1]: F.col(f"{spare}.margin"), out[2]: known & (F.col(f"{spare}.margin") >= min_margin)})
        .drop(spare)
    )
