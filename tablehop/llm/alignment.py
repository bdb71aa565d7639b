"""Alignment of two tokenizers' tokens over a corpus, as columns of Arrow tables.

Both tokenizers cut the same bytes. A running sum of token lengths gives each token the
offset at which it ends. An outer join of the two token tables on that offset has one row
for each stretch of bytes between neighbouring cuts, that is, for each pair of
overlapping tokens; the token that goes on beyond a cut is filled in from the next row.
Offsets at which both tokenizers cut end a group.

Spark then adds up in how many documents each pair of ids is linked, and brings the sums
back to the documents.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablehop.llm.packing import TokenEncoder, Vocabulary, read_ranks
from tablehop.session import checkpointed, written

LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())])
ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<struct<a: int, b: int, n: int>>"
SLICE_BYTES = 1 << 20
MOST_WORDS = 100_000  # remembered by each tokenizer


class PieceEncoder(dict):
    """Piece ids of texts by a SentencePiece model, with the bytes they stand for, remembering those of seen words.

    No piece of the model goes on after a space that follows another character, or holds a
    line break, so a text's pieces are those of its words with the spaces before them.
    """

    words = re.compile(r" *[^ \n]+| *\n| +")

    def __init__(self, model: bytes, most_words: int = MOST_WORDS) -> None:
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("\n" in p or "▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the model has pieces that reach over word ends")
        self.bytes_of = [bytes([int(p[3:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                         for i, p in enumerate(pieces)]
        self.most_words = most_words

    def learn(self, words: list[str]) -> None:
        """Remember the pieces of new words. One call of the model for all of them takes half the time of a call for each."""
        # The model puts a space before a text. It and the line break are one piece each, and are cut off.
        for word, (_, _, *ids) in zip(words, self.model.encode(["\n" + word for word in words], num_threads=1)):
            self[word] = np.array(ids, np.int32).tobytes(), b"".join([self.bytes_of[i] for i in ids])

    def encode(self, text: str) -> tuple[bytes, bytes]:
        """Ids as little-endian 32-bit numbers, and the pieces' bytes, of a text that starts with a space."""
        if len(self) > self.most_words:
            self.clear()
        words = self.words.findall(text)
        if new := [word for word in set(words) if word not in self]:
            self.learn(new)
        found = [self[word] for word in words]
        return b"".join([ids for ids, _ in found]), b"".join([spelt for _, spelt in found])


def _token_table(tokens: list[bytes], lengths: pa.Array, name: str) -> pa.Table:
    """One row per token: its document, its id under ``name``, and the byte at which it ends in all documents' joined texts."""
    counts = np.array([len(t) // 4 for t in tokens], np.int32)
    lists = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(counts))).astype(np.int32), np.frombuffer(b"".join(tokens), np.int32))
    ids = pc.list_flatten(lists)
    return pa.table({"end": pc.cumulative_sum(lengths.take(ids)), f"doc_{name}": pc.list_parent_indices(lists), name: ids})


def _texts_of(values: pa.Array, ends_list: pa.Array, joiner: str) -> pa.Array:
    """Join runs of strings; ``ends_list`` marks with true the last string of each run."""
    ends = np.flatnonzero(ends_list.to_numpy(zero_copy_only=False)) + 1
    return pc.binary_join(pa.ListArray.from_arrays(np.concatenate(([0], ends)).astype(np.int32), values), joiner)


def _written_groups(links: pa.Table, both: pa.Array) -> pa.Array:
    """For each group the ids of both sides, written ``a1,a2|b1``."""
    group = pc.subtract(pc.cumulative_sum(both.cast(pa.int64())), both.cast(pa.int64()))
    sides = []
    for name in ("a", "b"):
        own = links[name].is_valid()
        ids, groups = links[name].filter(own).combine_chunks().cast(pa.string()), group.filter(own).to_numpy()
        last = pa.array(np.append(groups[1:] != groups[:-1], True))
        sides.append(_texts_of(ids, last, ","))
    return pc.binary_join_element_wise(*sides, "|")


def align(a_tokens: list[bytes], b_tokens: list[bytes], a_lengths: pa.Array, b_lengths: pa.Array) -> pa.Array:
    """Align each document's tokens, given as 32-bit ids; both lists cut the same bytes. Documents may have no tokens.

    Returns a struct for each document: numbers of tokens, groups and links, the digest of
    the groups, and its different links with how often each occurs.
    """
    n = len(a_tokens)
    a, b = _token_table(a_tokens, a_lengths, "a"), _token_table(b_tokens, b_lengths, "b")
    cuts = a.join(b, "end", join_type="full outer", use_threads=False).sort_by("end").combine_chunks()
    both = pc.and_(cuts["a"].is_valid(), cuts["b"].is_valid()).combine_chunks()
    doc = pc.coalesce(cuts["doc_a"], cuts["doc_b"]).combine_chunks()
    digests = [""] * n
    if len(doc):
        written_groups = _written_groups(cuts, both)
        owners = doc.filter(both).to_numpy()
        last = np.append(owners[1:] != owners[:-1], True)
        for i, text in zip(owners[last].tolist(), _texts_of(written_groups, pa.array(last), ";")):
            digests[i] = hashlib.sha256(text.as_buffer()).hexdigest()
    links = pa.table({"doc": doc, **{name: pc.fill_null_backward(cuts[name]) for name in ("a", "b")}})
    different = links.group_by(["doc", "a", "b"], use_threads=False).aggregate([([], "count_all")]).sort_by("doc").combine_chunks()
    ends = np.cumsum(np.bincount(different["doc"].to_numpy(), minlength=n))
    fields = [different[name].combine_chunks().cast(pa.int32()) if len(different) else pa.array([], pa.int32())
              for name in ("a", "b", "count_all")]
    counts = [np.array([len(t) // 4 for t in tokens], np.int64) for tokens in (a_tokens, b_tokens)]
    counts += [np.bincount(docs.to_numpy(), minlength=n).astype(np.int64) for docs in (doc.filter(both), doc)]
    return pa.StructArray.from_arrays(
        [*map(pa.array, counts), pa.array(digests, pa.string()),
         pa.ListArray.from_arrays(np.concatenate(([0], ends)).astype(np.int32), pa.StructArray.from_arrays(fields, fields=list(LINK)))],
        ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])


def aligned_tokens(docs: DataFrame, vocabulary: Vocabulary, model: bytes) -> DataFrame:
    """Tokenize the texts of ``doc_id, text`` rows, each with a space before it, in both ways and align the tokens.

    The result has the columns of ``align`` next to ``doc_id``.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary._replace(added={}), model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = shared.value
        a_encoder, b_encoder = TokenEncoder(vocabulary, MOST_WORDS), PieceEncoder(model)
        a_lengths = pa.array([len(a_encoder.encoding.decode_single_token_bytes(i)) for i in range(a_encoder.encoding.n_vocab)])
        b_lengths = pa.array([len(b) for b in b_encoder.bytes_of])

        def out(ids: pa.Array, a: list[bytes], b: list[bytes]) -> pa.RecordBatch:
            found = align(a, b, a_lengths, b_lengths)
            return pa.RecordBatch.from_arrays([ids, *found.flatten()], ["doc_id", *(field.name for field in found.type)])

        for batch in batches:
            first, a, b, size = 0, [], [], 0
            for text in batch.column(1):
                text = text.as_py() or ""
                ids, spelt = b_encoder.encode(" " + text) if text else (b"", b"")
                same = text and spelt == b" " + text.encode()
                # The word in front makes the text start with a space; its one token is cut off.
                a.append(a_encoder.encode("a " + text)[4:] if same else b"")
                b.append(ids if same else b"")
                size += len(spelt)
                if size > SLICE_BYTES:
                    yield out(batch.column(0).slice(first, len(a)), a, b)
                    first, a, b, size = first + len(a), [], [], 0
            if a:
                yield out(batch.column(0).slice(first), a, b)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {ALIGNED}")


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a batch hold each link."""
    for batch in batches:
        links = pa.Table.from_struct_array(pc.list_flatten(batch.column(0)))
        counted = links.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")])
        yield from counted.rename_columns(["a", "b", "docs"]).combine_chunks().to_batches()


def count_links(aligned: DataFrame) -> DataFrame:
    """For each pair of ids that are linked: ``docs``, in how many documents, and ``best``, whether no pair of ``a`` is in more."""
    counts = aligned.select("links").mapInArrow(_count_links, "a int, b int, docs long").groupBy("a", "b").agg(F.sum("docs").alias("docs"))
    return counts.withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy("a")))


def align_documents(docs: DataFrame, vocabulary: Vocabulary, model: bytes, most_broadcast: int = 2_000_000) -> DataFrame:
    """Align the tokens of two tokenizers in every text of ``docs``.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for every
    row. A link is a pair of tokens that overlap; its count is the number of documents (rows)
    with a link of the same two ids. ``count_sum`` adds up the counts of a document's links,
    and ``n_best`` is how many of them have the highest count of their first id. A text that
    is null, empty or not kept byte for byte by the second tokenizer has no tokens: all
    numbers are 0 and the digest is empty. Other columns of ``docs`` are ignored.

    The counts go to all executors if there are at most ``most_broadcast`` pairs, and are
    joined by shuffling the links otherwise.
    """
    aligned = written(aligned_tokens(docs, vocabulary, model).withColumn("row", F.monotonically_increasing_id()))
    counts = checkpointed(count_links(aligned))
    if counts.count() <= most_broadcast:
        counts = F.broadcast(counts)
    sums = (aligned.select("row", F.inline("links")).join(counts, ["a", "b"]).groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("docs")).alias("count_sum")))
    return aligned.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0).cast("long")).alias("n_best"),
        F.coalesce("count_sum", F.lit(0).cast("long")).alias("count_sum"), "groups_sha256")


def read_pieces(tokenizer_dir: str | None = None) -> bytes:
    """The SentencePiece model in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as model:
        return model.read()


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token alignment of every text in the ``documents`` table."""
    return align_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), read_ranks(), read_pieces())
