"""Objects that each Python worker loads once and keeps from task to task."""

from __future__ import annotations

import pickle

from pyspark import SparkContext, cloudpickle


class Shared:
    """A broadcast object that workers can load without this package installed.

    What the object learns while it works, such as a memo, stays with the worker's copy.
    """

    def __init__(self, context: SparkContext, value: object):
        self.held = context.broadcast([cloudpickle.dumps(value)])

    def get(self) -> object:
        held = self.held.value
        if isinstance(held[0], bytes):
            held[0] = pickle.loads(held[0])
        return held[0]
