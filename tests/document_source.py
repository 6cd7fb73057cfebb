"""A made-up document database for tests: a Spark data source with the options of the MongoDB connector.

Each document is a file, named by its id fields, so that a document with the same id replaces it.
"""

import hashlib
import json
import os
import pickle
import uuid

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, InputPartition, WriterCommitMessage


class DocumentSource(DataSource):
    @classmethod
    def name(cls):
        return "documents"

    def reader(self, schema):
        return _Reader(self.options, schema)

    def writer(self, schema, overwrite):
        assert not overwrite and self.options["writeconcern.w"] == "majority"
        return _Writer(self.options, schema)


def _folder(options):
    return os.path.join(options["path"], options["database"], options["collection"])


class _Reader(DataSourceReader):
    def __init__(self, options, schema):
        self.folder, self.names = _folder(options), schema.names

    def partitions(self):
        return [InputPartition(None)]

    def read(self, partition):
        for name in os.listdir(self.folder) if os.path.isdir(self.folder) else []:
            with open(os.path.join(self.folder, name), "rb") as file:
                document = pickle.load(file)
            yield tuple(document.get(n) for n in self.names)


class _Writer(DataSourceWriter):
    def __init__(self, options, schema):
        self.folder, self.options = _folder(options), dict(options)

    def write(self, iterator):
        os.makedirs(self.folder, exist_ok=True)
        keys = self.options.get("idfieldlist", "").split(",")
        for row in iterator:
            document = row.asDict()
            key = json.dumps([str(document[k]) if document[k] is not None else None for k in keys]) if keys != [""] else uuid.uuid4().hex
            with open(os.path.join(self.folder, hashlib.sha1(key.encode()).hexdigest()), "wb") as file:
                pickle.dump(document, file)
        return WriterCommitMessage()
