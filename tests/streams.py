"""Helpers for stream tests: lay a table out as several files that arrive one after another."""

from __future__ import annotations

import os

import pyarrow.parquet as pq


def split_table(src_base: str, name: str, dst: str, parts: int) -> list[str]:
    """Write ``name`` as ``parts`` files ``name-000.parquet``... in stored order; return their paths."""
    table = pq.read_table(os.path.join(src_base, f"{name}.parquet"))
    os.makedirs(dst, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dst, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def stage(paths: list[str], folder: str, upto: int) -> None:
    """Make the first ``upto`` files visible in ``folder`` (later ones are moved in afterwards)."""
    os.makedirs(folder, exist_ok=True)
    for p in paths[:upto]:
        target = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)
