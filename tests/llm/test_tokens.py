import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from riskmesh.llm.packing import Packer, packed
from riskmesh.llm.token_counts import piece_counter, read_vocabulary, token_counts

WORDS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
# Made-up texts with what tokenizers treat specially.
TEXTS = {1: "It's 12 o'clock", 2: "a<|endoftext|>b", 3: "ÉCOLE À×B ÷ Straße ŒUVRE", 4: "你好 “hi”\x01½ 🎉🎉", 5: None, 6: "", 7: "a  b\n\n c,d;e12", 8: "plain words " * 3000}


@pytest.mark.parametrize("tokens, segments", [(4096, 256), (64, 3)])
def test_packed_pieces_make_up_the_tokenizers_output(documents, tokens, segments):
    tokenizer = Tokenizer.from_file(WORDS)
    texts, sequences = {}, {}
    for r in packed(documents(TEXTS), WORDS, tokens, segments).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        texts.setdefault(r.doc_id, []).append((r.start, ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert {i: sum((ids for _, ids in sorted(p)), []) for i, p in texts.items()} == {
        i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in TEXTS.items()}
    for pieces in sequences.values():
        pieces.sort()
        assert len(pieces) <= segments and sum(n for _, n in pieces) <= tokens
        assert [at for at, _ in pieces] == [0, *np.cumsum([n for _, n in pieces])[:-1]]


def test_packer_keeps_every_limit_and_pads_little():
    rng, packer = random.Random(2), Packer(1000, 20, 600)
    sizes = [(rng.randrange(300), rng.randrange(300, 900)) for _ in range(2000)]
    pieces = [p for i, (free, total) in enumerate(sizes) for p in packer.add(i, free, total)] + list(packer.rest())
    tokens, loss, done = {}, {}, dict.fromkeys(range(2000), 0)
    for i, start, length, sequence, _ in pieces:
        tokens[sequence] = tokens.get(sequence, 0) + length
        loss[sequence] = loss.get(sequence, 0) + max(0, start + length - max(start, sizes[i][0]))
        done[i] += length
    assert max(tokens.values()) <= 1000 and max(loss.values()) <= 600 and list(done.values()) == [t for _, t in sizes]
    # Every full sequence is short of tokens or of tokens that bear loss, not of both.
    assert all(tokens[s] > 980 or loss[s] > 580 for s in list(tokens)[:-20])


def test_token_counts_equal_a_unigram_tokenizer(documents):
    pieces, _ = read_vocabulary(PIECES)
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces, *[(f"<0x{i:02X}>", 0.0) for i in range(256)]], 0, True))
    expected = {i: len(tokenizer.encode("▁" + t.replace(" ", "▁")).ids) if t else 0 for i, t in TEXTS.items()}
    assert {r.doc_id: r.n_tokens for r in token_counts(documents(TEXTS), PIECES).collect()} == expected


def test_equal_scores_are_settled_as_in_the_tokenizer():
    rng = random.Random(4)
    pieces = [("▁", -2.0), *{(w, -float(len(w))) for w in ("".join(rng.choices("abc", k=rng.randrange(1, 4))) for _ in range(15))}]
    tokenizer, count = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], 0, False)), piece_counter(pieces, False)
    for _ in range(300):
        word = "▁" + "".join(rng.choices("abcd", k=9))
        assert count(word) == len(tokenizer.encode(word).ids), word
