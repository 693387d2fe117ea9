"""State that lives as long as a Python worker process."""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable
from typing import Any


def worker_state(kind: str, content: bytes | str, build: Callable[[], Any]) -> Any:
    """What ``build`` returns, made once per worker process and per ``content``.

    Spark reuses Python workers for many tasks; vocabularies and word caches therefore survive
    from task to task. A lost worker only rebuilds them.
    """
    data = content.encode() if isinstance(content, str) else content
    held = vars(sys).setdefault("_corpus_worker_state", {})
    key = (kind, hashlib.md5(data).digest())
    if key not in held:
        held[key] = build()
    return held[key]


def read_bytes(path: str) -> bytes:
    """A small model or vocabulary file on the submitting machine; its bytes travel with the job."""
    with open(path, "rb") as f:
        return f.read()
