"""Verify row group pruning by deliberately corrupting the test data's row groups that a job should skip."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_CHECKSUM_CHUNK = 512


def corrupt_row_groups(
    table_dir: str, should_preserve: Callable[[pa.Table], bool] = lambda table: False
) -> float:
    """Overwrite the pages of each row group that fails ``should_preserve`` and return the fraction of groups preserved.

    Footers and Bloom filters stay intact.
    """
    preserved_flags = []
    for path in Path(table_dir).rglob("*.parquet"):
        content = bytearray(path.read_bytes())
        parquet_file = pq.ParquetFile(pa.BufferReader(bytes(content)))
        for index in range(parquet_file.num_row_groups):
            preserved_flags.append(should_preserve(parquet_file.read_row_group(index)))
            row_group = parquet_file.metadata.row_group(index)
            for chunk in (
                []
                if preserved_flags[-1]
                else map(row_group.column, range(row_group.num_columns))
            ):
                start = chunk.dictionary_page_offset or chunk.data_page_offset
                content[start : start + chunk.total_compressed_size] = (
                    b"\xff" * chunk.total_compressed_size
                )
        path.write_bytes(content)
        path.with_name(f".{path.name}.crc").write_bytes(_build_crc_file(content))
    return sum(preserved_flags) / len(preserved_flags)


def _build_crc_file(content: bytes) -> bytes:
    """Build the contents of the ``.crc`` checksum sidecar that Hadoop stores alongside a local file."""
    checksums = [
        zlib.crc32(content[start : start + _CHECKSUM_CHUNK])
        for start in range(0, len(content), _CHECKSUM_CHUNK)
    ]
    return b"crc\0" + struct.pack(
        f">{len(checksums) + 1}I", _CHECKSUM_CHUNK, *checksums
    )
