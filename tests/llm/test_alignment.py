import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tablehop.llm import alignment, packing


@pytest.fixture(scope="module")
def plain_tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def byte_alphabet():
    """The character that stands for each byte in the byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}


def plain_alignment(docs, a_tokenizer, b_tokenizer):
    """By definition: compare the byte ranges of all tokens of a text."""
    alphabet, parts, held = byte_alphabet(), {}, Counter()
    for doc, text in docs:
        want = (" " + (text or "")).encode()
        encoded = a_tokenizer.encode(want.decode(), add_special_tokens=False)
        a = [(i, bytes(alphabet[c] for c in token)) for i, token in zip(encoded.ids, encoded.tokens)]
        b = []
        for i in b_tokenizer.encode(text or ""):
            piece = b_tokenizer.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if b_tokenizer.is_byte(i) else piece.replace("▁", " ").encode()))
        if not text or any(b"".join(t for _, t in side) != want for side in (a, b)):
            a = b = []
        a, b = ([(i, int(end) - len(t), int(end)) for (i, t), end in zip(side, np.cumsum([len(t) for _, t in side]))] for side in (a, b))
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [[",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in (a, b)]
                  for low, high in zip([0, *cuts], cuts)]
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        held.update(set(links))
        parts[doc] = len(a), len(b), groups, links
    highest = defaultdict(int)
    for (i, _), n in held.items():
        highest[i] = max(highest[i], n)
    return {doc: (n_a, n_b, len(groups), len(links), sum(held[x] == highest[x[0]] for x in links), sum(held[x] for x in links),
                  hashlib.sha256(";".join("|".join(g) for g in groups).encode()).hexdigest() if groups else "")
            for doc, (n_a, n_b, groups, links) in parts.items()}


ODD = ["", None, " ", "  two  spaces ", "\n\nlines\n of\n\n\n text \n", "tab\tand\r\nreturn", "▁ is a mark", "<|endoftext|> <s> </s> <0x41>",
       "Größe, naïve 東京 🎉👩‍👩‍👧", "zero\x00byte", "x" * 700, " " * 300, "don't we'll  it's", "1234567 89.5%", "  wide　", "same", "same"]


def test_alignment_equals_a_comparison_of_byte_ranges(spark, plain_tokenizers, sf001):
    texts = [r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").limit(60).collect()]
    docs = list(enumerate(ODD + [t[:1500] for t in texts if t]))
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, row int, links string")
    want = plain_alignment(docs, *plain_tokenizers)
    for most in (2_000_000, 0):
        got = alignment.align_documents(frame, packing.read_ranks(), alignment.read_pieces(), most).collect()
        assert {r["doc_id"]: tuple(r)[1:] for r in got} == want
    assert want[1][0] == want[6][0] == 0 < want[7][0]


def test_words_are_encoded_as_in_the_whole_text(plain_tokenizers, sf001, spark):
    encoder = alignment.PieceEncoder(alignment.read_pieces(), most_words=50)
    texts = [r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    for text in [t for t in ODD + texts + [" " * 200_000 + "end", "long" * 50_000] if t]:
        ids, _ = encoder.encode(" " + text)
        assert np.frombuffer(ids, np.int32).tolist() == plain_tokenizers[1].encode(text)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_documents(empty, packing.read_ranks(), alignment.read_pieces()).collect() == []


def test_new_words_of_a_text_take_one_call_of_the_model():
    encoder = alignment.PieceEncoder(alignment.read_pieces())
    model, calls = encoder.model, []

    class Counted:
        def encode(self, *args, **kwargs):
            calls.append(args)
            return model.encode(*args, **kwargs)

    encoder.model = Counted()
    text = " one two  three\nfour one \u00e9\U0001f600"
    ids, spelt = encoder.encode(text)
    assert spelt == text.encode() and encoder.encode(text) == (ids, spelt) and len(calls) == 1
