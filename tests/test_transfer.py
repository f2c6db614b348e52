"""Commands that move transaction files into a topic or the history table."""

import os
import uuid
from fraudlens.streaming.sources import queue_records


class Reader:
    """Takes the place of a session and its stream reader, and keeps what it is told."""

    def __init__(self):
        self.readStream, self.told = self, {}

    def format(self, name):
        self.told["format"] = name
        return self

    def option(self, name, value):
        return self.options(**{name: value})

    def options(self, **options):
        self.told |= options
        return self

    def load(self):
        return self.told


def test_queue_reader_options():
    told = queue_records(Reader(), "b1:9092,b2:9092", "cards", "reports", "earliest", {"maxOffsetsPerTrigger": "5"}, 64)
    assert told == {
        "format": "kafka",
        "kafka.bootstrap.servers": "b1:9092,b2:9092",
        "subscribe": "cards",
        "startingOffsets": "earliest",
        "minPartitions": "64",
        "kafka.group.id": "reports",
        "maxOffsetsPerTrigger": "5",
    }
    assert queue_records(Reader(), "b:9092", "cards").keys() == {"format", "kafka.bootstrap.servers", "subscribe", "startingOffsets"}
