"""Values that a worker keeps from task to task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark import TaskContext

# Slots in which keys that came once leave a mark.
SLOTS = 1 << 22
TEXTS_AT_ONCE = 200

# Results that one task keeps at most.
KEPT = 4
# What this worker's present task and the one before it asked for.
_task: int | None = None
_now: dict = {}
_before: dict = {}


def let_go_of_idle() -> None:
    """In a new task, forget what the task before it had no use for.

    Workers outlive the jobs that they run, so the words of one operator would
    take memory while all later ones work. Each operator on texts calls this.
    """
    global _task, _now, _before
    context = TaskContext.get()
    task = context.taskAttemptId() if context else None
    if task != _task:
        _task, _now, _before = task, {}, _now


def kept_in_worker(make: Callable) -> Callable:
    """Keep a function's results from task to task, as long as tasks ask for them."""
    @wraps(make)
    def kept(key):
        let_go_of_idle()
        name = make, key
        if name not in _now:
            if len(_now) == KEPT:
                _now.clear()
            _now[name] = _before[name] if name in _before else make(key)
        return _now[name]

    return kept


class Remembered(dict):
    """A dict that works out missing values, and keeps those asked for again.

    Most words of a corpus come once, and would take most of the memory. It
    starts afresh when ``most`` values are kept.
    """

    def __init__(self, work_out: Callable, most: int):
        super().__init__()
        self.work_out, self.most, self.met = work_out, most, bytearray(SLOTS)

    def __missing__(self, key):
        value = self.work_out(key)
        slot = hash(key) % SLOTS
        if not self.met[slot]:
            self.met[slot] = 1
            return value
        if len(self) >= self.most:
            self.clear()
            self.met = bytearray(SLOTS)
        self[key] = value
        return value


def each_text(texts: pa.Array) -> Iterator[str | None]:
    """The texts one by one; only a few at once are held as Python strings."""
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        yield from texts.slice(start, TEXTS_AT_ONCE).to_pylist()
