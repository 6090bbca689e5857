import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.packing import packed, plan
from ledgerlens.llm.tokenize import UnitEncoder, token_pieces

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def best_fit_decreasing(lengths, window):
    """The textbook method, one piece at a time: how full each window gets."""
    room = []
    for n in sorted(lengths, reverse=True):
        fits = [r for r in room if r >= n]
        if fits:
            room.remove(min(fits))
            room.append(min(fits) - n)
        else:
            room.append(window - n)
    return sorted(room)


@pytest.mark.parametrize("seed", range(20))
def test_plan_equals_piecewise_best_fit(seed):
    rng = random.Random(seed)
    window = rng.choice([7, 64, 100])
    lengths = [rng.choice([rng.randint(1, window), 3, window // 2]) for _ in range(rng.choice([1, 40, 300]))]
    counts = Counter(lengths)
    filled = {}
    rows = plan(counts, window)
    for length, own in rows.groupby("length"):
        bounds = [*own["rank"], counts[length]]
        for (_, r), upto in zip(own.iterrows(), bounds[1:], strict=True):
            for n in range(upto - r["rank"]):
                at = r["offset"] + n % r["each"] * length
                filled.setdefault(r["sequence"] + n // r["each"], []).append((at, length))
    for places in filled.values():
        places.sort()
        assert [a for a, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]]
    assert sorted(window - sum(n for _, n in p) for p in filled.values()) == best_fit_decreasing(lengths, window)


def test_units_give_the_ids_of_the_whole_text(spark, small_root):
    texts = [r.text for r in spark.read.parquet(f"{small_root}/documents.parquet").collect()]
    texts += ["", " ", "a b c", "it's we'll x'y", "İstanbul ΣΑΣ é ñ", "a_b-c... (d) 12ab34", "<|endoftext|> x<|startoftext|>y",
              "\tA\r\nB\x1cC d", "don't!!! *** wow### ½ µm ª 漢字 😀"]
    whole = Tokenizer.from_file(TOKENIZER)
    ids, bounds = UnitEncoder(TOKENIZER).encode(texts)
    for text, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True):
        assert ids[a:b].tolist() == whole.encode(text, add_special_tokens=False).ids


def test_every_id_lies_in_one_piece_and_sequences_have_no_gaps(spark):
    rng = random.Random(1)
    texts = [None, "", " ".join(f"w{i}" for i in range(700))] + ["same text here"] * 30
    texts += [" ".join(rng.choices(["alpha", "beta", "gamma,"], k=rng.randint(1, 90))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    window = 64
    rows = packed(token_pieces(docs, TOKENIZER, 2, window), window).withColumn("crc", F.crc32("ids")).collect()
    whole = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own])
        assert ids.tolist() == [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(r.doc_tokens == len(ids) and r.length == len(r.ids) // 4 and r.crc == zlib.crc32(r.ids) for r in own)
        assert [r.start for r in own] == list(range(0, len(ids), window))
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        upto = 0
        for at, n in sorted(places):
            assert at == upto
            upto += n
        assert upto <= window
    assert len(sequences) * window <= 1.1 * sum(r.length for r in rows) + window
    assert packed(token_pieces(docs.limit(0), TOKENIZER, 2, window), window).count() == 0
