"""Round-trip tests for tokenisation and sequence packing against the reference tokenizer."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, documents, create_edge_case_documents
from uptake.llm import tokens
from uptake.llm.packing import HarmonicPacker, pack_documents, padded_sequences
from uptake.llm.queries import EOS_TOKEN_ID, TOKENIZER_FILE, packed_pieces
from uptake.llm.tokens import Encoder, tokenizer_path


def reference_token_ids(texts, tokenizer_file=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, EOS_TOKEN_ID], "<u4").tobytes()
        for encoding in encodings
    ]


def sequence_lengths(pieces):
    """Return each sequence's token count, asserting contiguous sequence IDs and offsets."""
    token_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id] and piece.length > 0
        token_counts[piece.sequence_id] += piece.length
    assert sorted(token_counts) == list(range(len(token_counts)))
    return list(token_counts.values())


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_full_text_encoding(monkeypatch, name, by_word):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    monkeypatch.setattr(tokens, "LOAD_BYTES", 500)
    parts = [
        *"aZΣİ9'.¶ \n\t\x0b\x1c\x85\0\u00a0\u0301\u2028\U0001f600",
        "'s",
        "<|endoftext|>",
    ]
    rng = np.random.default_rng(0)
    texts = [
        "".join(parts[n] for n in rng.integers(len(parts), size=20))
        for _ in range(2_000)
    ]
    texts += ["", " ", "<|startoftext|>"]
    texts += [
        f"{char} Ab{char} {char}ÿ. ß{char}{char}s" for char in map(chr, range(0x250))
    ]
    encoder = Encoder(tokenizer_path(name), EOS_TOKEN_ID)
    assert encoder.by_word == by_word
    assert list(encoder.start()(pa.array(texts))) == reference_token_ids(texts, name)


@settings(deadline=None)
@given(st.lists(st.integers(1, 300), max_size=200), st.integers(1, 9), st.booleans())
def test_every_token_is_packed_once_and_no_sequence_overflows(
    lengths, num_classes, cut_to_fit
):
    packer = HarmonicPacker(120, num_classes, cut_to_fit)
    pieces = [
        piece
        for n, size in enumerate(lengths)
        for piece in packer.cut(n, bytes(4 * size))
    ]
    sequences = list(packer.fill(pieces))
    assert all(
        0 < sum(piece.length for piece in sequence) <= 120 for sequence in sequences
    )
    packed = [
        (p.doc_id, p.start + i) for s in sequences for p in s for i in range(p.length)
    ]
    assert sorted(packed) == [
        (n, i) for n, size in enumerate(lengths) for i in range(size)
    ]
    assert cut_to_fit or len(pieces) == sum(-(-size // 120) for size in lengths)


def test_size_class_k_sequence_has_k_pieces_and_little_padding():
    packer = HarmonicPacker()
    lengths = np.random.default_rng(0).integers(1, 3_000, 5_000).tolist()
    pieces = [piece for size in lengths for piece in packer.cut(0, bytes(4 * size))]
    for sequence in list(packer.fill(pieces))[: -packer.classes]:
        [size_class] = {packer.class_of(piece.length) for piece in sequence}
        assert len(sequence) == size_class or size_class == packer.classes
        assert sum(piece.length for piece in sequence) > 0.95 * packer.capacity


def test_padded_sequences_round_trip_edge_case_texts(spark):
    texts = [row[1] for row in EDGE_CASE_ROWS]
    encoder = Encoder(tokenizer_path(TOKENIZER_FILE), EOS_TOKEN_ID)
    packed_df = pack_documents(
        documents(spark, enumerate(texts)), encoder, HarmonicPacker(512)
    )
    sequences = {
        row.sequence_id: row
        for row in padded_sequences(packed_df, 512, pad_id=7).collect()
    }
    pieces = packed_df.collect()
    restored = [b""] * len(texts)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        sequence = sequences[piece.sequence_id]
        restored[piece.doc_id] += sequence.ids[4 * piece.offset :][: 4 * piece.length]
        if piece.offset == sequence.offsets[-1]:
            end = piece.offset + piece.length
            assert sequence.ids[4 * end :] == b"\7\0\0\0" * (512 - end)
    assert (
        restored == reference_token_ids(texts) and max(sequence_lengths(pieces)) == 512
    )


def test_handles_edge_cases_and_empty_input(spark):
    docs = create_edge_case_documents(spark)
    encoder = Encoder(tokenizer_path(TOKENIZER_FILE), EOS_TOKEN_ID)
    lengths = sequence_lengths(pack_documents(docs, encoder).collect())
    assert 4 * sum(lengths) == sum(
        map(len, reference_token_ids([row[1] for row in EDGE_CASE_ROWS]))
    )
    assert pack_documents(docs.limit(0), encoder).collect() == []


def test_sample_pieces_match_reference_tokens_and_fill_sequences(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    tokens_by_doc = dict(zip(docs["doc_id"], reference_token_ids(docs["text"])))
    pieces = packed_pieces(spark, sample).collect()
    bytes_seen = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_bytes = tokens_by_doc[piece.doc_id]
        assert (4 * piece.start, 4 * piece.doc_tokens) == (
            bytes_seen[piece.doc_id],
            len(token_bytes),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_bytes[4 * piece.start :][: 4 * piece.length]
        )
        bytes_seen[piece.doc_id] += 4 * piece.length
    assert bytes_seen == {
        doc_id: len(token_bytes) for doc_id, token_bytes in tokens_by_doc.items()
    }
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 4096 and np.mean(lengths) > 0.98 * 4096
