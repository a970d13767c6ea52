"""Helpers for landing response files under the warehouse root and loading them."""

import json
import os
from pathlib import Path
from uuid import uuid4

from pitwall.sources.manifest import TrackedFeeds


def land_responses(warehouse, *responses, name=None):
    """Write responses as JSON Lines, one file per response by default, and return the paths."""
    paths = []
    for response in responses:
        partition_dir = Path(warehouse.root, f"endpoint={response['endpoint']}")
        paths.append(partition_dir / (name or f"{uuid4().hex}.json"))
        paths[-1].parent.mkdir(parents=True, exist_ok=True)
        with paths[-1].open("a") as file:
            print(json.dumps(response, default=lambda ts: ts.isoformat()), file=file)
    return paths


def corrupt_files(*paths):
    """Corrupt test files, preserving size and mtime so a file listing shows no change."""
    for path in paths:
        original_stat = path.stat()
        path.write_bytes(b"?" * original_stat.st_size)
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def open_feeds(warehouse):
    return TrackedFeeds.open(warehouse.root, warehouse)


def run(loader_cls, warehouse, row_cap=None):
    return loader_cls(warehouse, open_feeds(warehouse), row_cap=row_cap).run()
