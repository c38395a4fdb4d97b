"""Token ids against the tokenizers library, and packings against what a packing must be."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from flowsight.llm import packing
from flowsight.llm.tokens import Encoder, tokenizer_text

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts():
    """Invented texts with every character the fast way may take, and ones it must not."""
    rng = random.Random(2)
    letters = [chr(c) for c in range(1, 0x250)] + list("‘’“”…€Σσς漢字🙂 \n\t' 'S've<|>")
    texts = ["".join(rng.choice(letters) for _ in range(200)) for _ in range(100)]
    texts += [f"it{c}s {c}{c}1{c}a don't I'LL _x_ 12½3" for c in map(chr, range(1, 0x250))]
    return texts + ["", " ", None, "a\0b", "<|endoftext|> x", "ΟΔΟΣ", "İstanbul", "étude", "word " * 5000]


def test_ids_equal_the_library():
    library, encoder = Tokenizer.from_file(PATH), Encoder(tokenizer_text(PATH))
    assert encoder.fast is not None
    for text in filter(None, made_up_texts()):
        assert encoder.ids(text).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_packing_round_trip(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)] + [(5, texts[5], 5), (None, "x", 0)],
                                 "doc_id long, text string, length int")
    library = Tokenizer.from_file(PATH)
    rows = packing.pack_documents(docs, PATH).collect()
    inside, per_doc = defaultdict(list), defaultdict(int)
    for r in rows:
        text = "x" if r.doc_id is None else texts[r.doc_id] or ""
        ids = np.array(library.encode(text, add_special_tokens=False).ids + [0], "<u4")[r.start:r.start + r.length]
        assert r.start == r.piece * 2048 and len(ids) == r.length and zlib.crc32(ids) == r.ids_crc32
        inside[r.sequence_id].append((r.offset, r.length))
        per_doc[r.doc_id] += r.length
    for places in inside.values():
        assert all(a + n == b for (a, n), (b, _) in zip([(0, 0), *sorted(places)], sorted(places)))
        assert sum(n for _, n in places) <= 2048
    assert len(inside) <= -(-sum(r.length for r in rows) // 2048) + 1
    sequences = packing.training_sequences(docs, PATH).collect()
    assert sum(len(s.ids) for s in sequences) == sum(r.length for r in rows)
    assert packing.pack_documents(docs.limit(0), PATH).count() == 0


def test_evolution_beats_plain_best_fit():
    rng = np.random.default_rng(4)
    lengths = rng.integers(200, 1100, 1500).tolist()
    plain = []
    packing.best_fit(list(range(len(lengths))), lengths, plain, 2048)
    bins = packing.evolve(lengths, [], seed=1)
    again = packing.evolve(lengths, [bins], seed=2)
    fill = np.bincount(again, lengths)
    assert fill.max() <= 2048 and fill.min() > 0
    assert max(again) <= max(bins) < len(plain)
