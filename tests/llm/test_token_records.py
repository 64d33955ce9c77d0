import json
import random
import shutil
import struct
import zlib
from contextlib import closing
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import collect_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_prose
from tripfold.llm import token_records
from tripfold.llm.token_ids import build_id_column, get_vocabulary_path
from tripfold.llm.token_records import (
    CorruptRecordError,
    TextEncoder,
    read_shard,
    read_token_records,
    write_token_records,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\x0b\x1c\x85\xa0 'stlE1ΣİÉ車🚕.́\x00\x01=\u0338#",
    "<|endoftext|>",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=20
).map("".join)


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder(get_vocabulary_path("word_bpe_49k.json"), by_word=True)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = random.Random(14)
    input_texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 100_000),
        *(generate_prose(rng, 9) for _ in range(60)),
    ]
    return dict(
        zip(
            rng.sample(range(-(2**62), 2**62, 2**40 + 1), len(input_texts)), input_texts
        )
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, encoder, texts):
    path = tmp_path_factory.mktemp("records") / "new földer"
    rows = [*texts.items(), *list(texts.items())[:5], (None, "no id")]
    write_token_records(documents(spark, rows), str(path), encoder, end_id=1, shards=4)
    return path


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_per_word_encoding_matches_reference_tokenizer(encoder, encode, input_texts):
    actual = build_id_column(*encoder.encode(pa.array(input_texts))).to_pylist()
    assert actual == list(map(encode, input_texts))


def test_reads_records_in_doc_id_order(spark, folder, texts, encode):
    expected, offset = [], 0
    for doc_id in sorted(texts):
        ids = [*encode(texts[doc_id]), 1]
        expected.append(
            {"doc_id": doc_id, "start": offset, "n_tokens": len(ids), "token_ids": ids}
        )
        offset += len(ids)
    assert collect_rows(read_token_records(spark, str(folder))) == expected


def test_record_files_are_readable_without_index(folder, texts, encode):
    def compute_masked_crc(data: bytes) -> int:
        crc = zlib.crc32(data)
        return (crc // 2**15 + crc * 2**17 + 0xA282EAD8) % 2**32

    shards = sorted(folder.glob("*.records"))
    data, sequences = b"".join(shard.read_bytes() for shard in shards), []
    while data:
        length, length_crc = struct.unpack_from("<QI", data)
        *ids, payload_crc = struct.unpack_from(f"<{length // 2}HI", data, 12)
        assert (length_crc, payload_crc) == (
            compute_masked_crc(data[:8]),
            compute_masked_crc(data[12 : 12 + length]),
        )
        sequences.append(ids)
        data = data[16 + length :]
    assert len(shards) == 4 and sequences == [
        [*encode(texts[doc_id]), 1] for doc_id in sorted(texts)
    ]


def test_seeded_shuffle_is_deterministic_and_preserves_records(spark, folder):
    unshuffled, shuffled, same_seed_rows, other_seed_rows = (
        collect_rows(read_token_records(spark, str(folder), seed))
        for seed in (None, 1, 1, 2)
    )
    assert shuffled == same_seed_rows != other_seed_rows and shuffled != unshuffled
    assert sorted(shuffled, key=lambda row: row["doc_id"]) == unshuffled


@pytest.mark.parametrize(
    "file, place",
    [("records", offset) for offset in (0, 9, 12, -1)]
    + [("index", offset) for offset in (0, 8, 16)],
)
def test_detects_corrupt_shard_files(folder, tmp_path, file, place):
    copy_dir = shutil.copytree(folder, tmp_path / "copy")
    shard = json.loads((copy_dir / "manifest.json").read_text())["shards"][0]
    data = bytearray((copy_dir / f"{shard['name']}.{file}").read_bytes())
    data[place] ^= 1
    (copy_dir / f"{shard['name']}.{file}").write_bytes(data)
    with pytest.raises(CorruptRecordError):
        list(read_shard(copy_dir.as_uri(), shard, id_bytes=2))


@pytest.mark.parametrize("read_bytes, reads", [(1, 1_000), (1_800, 10), (1 << 20, 1)])
def test_coalesces_reads_of_adjacent_records(tmp_path, monkeypatch, read_bytes, reads):
    payloads = [struct.pack("<H", token_id) for token_id in range(1_000)]
    batch = pa.record_batch(
        {"bucket": [0] * 1_000, "doc_id": range(1_000), "payload": payloads}
    )
    (shard_metadata,) = token_records._write_shards(
        iter([batch]), tmp_path.as_uri(), id_bytes=2
    )
    mock_files = {
        str(path): Mock(wraps=pa.OSFile(str(path))) for path in tmp_path.iterdir()
    }
    mock_fs = Mock(open_input_file=lambda path: closing(mock_files[path]))
    monkeypatch.setattr(
        token_records, "FileSystem", Mock(from_uri=lambda path: (mock_fs, path))
    )
    monkeypatch.setattr(token_records, "_READ_BYTES", read_bytes)
    records = read_shard(str(tmp_path), shard_metadata.to_pylist()[0], id_bytes=2)
    assert [(doc_id, offset, *ids) for doc_id, offset, ids in records] == [
        (n, n, n) for n in range(1_000)
    ]
    assert sum(file.read_at.call_count for file in mock_files.values()) == reads


def test_failed_and_retried_write_tasks_leave_one_complete_shard(tmp_path):
    batch = pa.record_batch({"bucket": [0], "doc_id": [5], "payload": [b"\x07\x00"]})

    def yield_then_fail():
        yield batch
        raise OSError("made-up power cut")

    with pytest.raises(OSError, match="power cut"):
        list(
            token_records._write_shards(
                yield_then_fail(), tmp_path.as_uri(), id_bytes=2
            )
        )
    assert not list(tmp_path.iterdir())
    for _ in range(2):
        (shard_metadata,) = token_records._write_shards(
            iter([batch]), tmp_path.as_uri(), id_bytes=2
        )
    ((doc_id, _, ids),) = read_shard(
        tmp_path.as_uri(), shard_metadata.to_pylist()[0], id_bytes=2
    )
    assert (doc_id, ids.tolist()) == (5, [7]) and len(list(tmp_path.iterdir())) == 2


def test_supports_large_token_ids_and_whitespace_preserving_vocabularies(
    spark, tmp_path
):
    path = get_vocabulary_path("byte_bpe_50k.json")
    text = "two  words\n"
    write_token_records(
        documents(spark, [(1, text)]), str(tmp_path), TextEncoder(path), 70_000
    )
    ids = [*Tokenizer.from_file(path).encode(text).ids, 70_000]
    (row,) = read_token_records(spark, str(tmp_path), packed=True).collect()
    assert row.token_ids == struct.pack(f"<{len(ids)}I", *ids)


def test_empty_input_writes_valid_output_that_is_not_overwritten(
    spark, tmp_path, encoder
):
    write_token_records(documents(spark, []), str(tmp_path), encoder, end_id=1)
    assert read_token_records(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_records(
            documents(spark, [(1, "a")]), str(tmp_path), encoder, end_id=1
        )
