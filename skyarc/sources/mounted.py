"""Write many small text files directly to a mounted file system.

Without its native library, Hadoop spawns three processes per file just to set permissions.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext, cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Follow Spark's naming rules for partition directories.
_ESCAPED = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_parts(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write the binary ``line`` values of a sorted partition to one part file per ``file_name``. Yields no rows."""
    part_name = f"part-{TaskContext.get().partitionId():05d}.txt"
    rows = (
        row
        for batch in batches
        for row in zip(batch["file_name"].to_pylist(), batch["line"].to_pylist())
    )
    for name, lines in groupby(rows, lambda row: row[0] or _HIVE_DEFAULT_PARTITION):
        partition_dir = os.path.join(
            folder,
            "file_name=" + _ESCAPED.sub(lambda match: f"%{ord(match[0]):02X}", name),
        )
        os.makedirs(partition_dir, exist_ok=True)
        # Do not truncate: every task attempt writes the same bytes, and another attempt may already have finished.
        with open(
            os.open(
                os.path.join(partition_dir, part_name), os.O_WRONLY | os.O_CREAT, 0o666
            ),
            "wb",
        ) as file:
            file.writelines(map(itemgetter(1), lines))
    yield from ()
