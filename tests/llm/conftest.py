"""Verify in every corpus test that executors do not need the library installed."""

import io
import pickle

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer


class IsolatedWorker(pickle.Unpickler):
    """Unpickler that simulates a worker on which the library cannot be imported."""

    def find_class(self, module, name):
        if module.partition(".")[0] in ("dwellmap", "corpus_pipeline"):
            raise ModuleNotFoundError(f"a task needs {name} of {module}")
        return super().find_class(module, name)


@pytest.fixture(autouse=True)
def self_contained_tasks(monkeypatch):
    original_dumps = CloudPickleSerializer.dumps

    def serialize_and_validate(serializer, task):
        payload = original_dumps(serializer, task)
        if not isinstance(task, Broadcast):
            IsolatedWorker(io.BytesIO(payload)).load()
        return payload

    monkeypatch.setattr(CloudPickleSerializer, "dumps", serialize_and_validate)
