"""Numbers for the batches of a job, and turns for batches that start together.

Every batch of a folder gets a number of its own by creating a marker file that
nobody else can create, so two runs started at the same moment never write the
same partition.  A batch takes its turn once all earlier ones have ended; while it
lasts it renews a sign of life, and one that stops doing so no longer holds up others.
"""

from __future__ import annotations

import hashlib
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Seconds between two signs of life, and without one until a batch counts as lost.
BEAT_S = 5.0
PATIENCE_S = 60.0


class Folder:
    """The few file-system calls needed beside Spark's readers and writers."""

    def __init__(self, spark: SparkSession, root: str):
        self.jvm, self.gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
        self.root = self.jvm.org.apache.hadoop.fs.Path(root)
        self.fs = self.root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(self.root, name)

    def exists(self, name: str) -> bool:
        return self.fs.exists(self.path(name))

    def names(self, name: str) -> list[str]:
        path = self.path(name)
        return [s.getPath().getName() for s in self.fs.listStatus(path)] if self.fs.exists(path) else []

    def touch(self, name: str) -> None:
        self.fs.create(self.path(name), True).close()

    def modified(self, name: str) -> int:
        return self.fs.getFileStatus(self.path(name)).getModificationTime()

    def create(self, name: str) -> bool:
        """Create an empty file; False if somebody else has done so."""
        path = self.path(name)
        self.fs.mkdirs(path.getParent())
        try:
            if self.fs.getUri().getScheme() == "file":  # where create() first looks and then writes
                nio = self.jvm.java.nio.file
                nio.Files.createFile(self.jvm.java.io.File(path.toUri().getPath()).toPath(),
                                     self.gateway.new_array(nio.attribute.FileAttribute, 0))
            else:
                self.fs.create(path, False).close()
        except Py4JJavaError as error:
            if "AlreadyExists" in error.java_exception.getClass().getName():
                return False
            raise
        return True


class Batches:
    """The batches that write below ``root``, numbered from 1."""

    def __init__(self, spark: SparkSession, root: str):
        self.folder = Folder(spark, f"{root.rstrip('/')}/_batches")

    def last(self) -> int:
        """The greatest number given so far."""
        return max((int(n) for n in self.folder.names(".") if n.isdigit()), default=0)

    def claim(self) -> int:
        """A number that no other batch has."""
        number = self.last() + 1
        while not self.folder.create(f"{number}/claimed"):
            number += 1
        return number

    def of_stream(self, job: str, checkpoint: str, epoch: int) -> int:
        """The number of a stream's micro-batch.

        Its first attempt takes the next free number and notes it, so that a
        replay writes the same partitions, and neither a new checkpoint nor
        another job ever writes them."""
        key = hashlib.sha256(f"{job} {checkpoint}".encode()).hexdigest()[:16]
        for name in self.folder.names(f"streams/{key}"):
            noted, number = name.split("-")
            if int(noted) == epoch:
                return int(number)
        number = self.claim()
        self.folder.touch(f"{number}/stream")
        self.folder.touch(f"streams/{key}/{epoch}-{number}")
        return number

    def settle(self, number: int) -> None:
        """Note that the batch will not write again."""
        self.folder.touch(f"{number}/settled")

    def settled(self, number: int) -> bool:
        """Whether the batch is over for good.  A stream comes back to a batch
        that failed or was lost; others never do."""
        names = self.folder.names(str(number))
        return "settled" in names or "stream" not in names and any(n.startswith("lost-") for n in names)

    def replayed(self, number: int) -> bool:
        return self.folder.exists(f"{number}/stream")

    def _await(self, number: int) -> None:
        """Wait until no living run is in the batch's turn."""
        seen: dict[str, tuple[int, float]] = {}
        while True:
            names = set(self.folder.names(str(number)))
            alive = [n for n in names if n.startswith("alive-")]
            if not alive and not names & {"ended", "settled"}:
                alive = ["claimed"]  # about to start
            alive = [n for n in alive if f"lost-{n}" not in names and n in names]
            if not alive:
                return
            for name in alive:
                try:
                    beat = self.folder.modified(f"{number}/{name}")
                except Py4JJavaError:  # ended just now
                    continue
                known, since = seen.setdefault(name, (beat, time.monotonic()))
                if beat != known:
                    seen[name] = beat, time.monotonic()
                elif time.monotonic() - since > PATIENCE_S:
                    self.folder.touch(f"{number}/lost-{name}")
            time.sleep(0.2)

    @contextmanager
    def turn(self, number: int, after: int = 0) -> Iterator[None]:
        """Be the only batch at work; earlier ones, from ``after`` on, go first."""
        for earlier in range(after + 1, number):
            self._await(earlier)
        name = f"{number}/alive-{uuid.uuid4().hex}"
        self.folder.touch(name)
        ended = threading.Event()

        def live() -> None:
            while not ended.wait(BEAT_S):
                self.folder.touch(name)

        thread = threading.Thread(target=live, daemon=True)
        thread.start()
        try:
            yield
        finally:
            ended.set()
            thread.join()
            self.folder.touch(f"{number}/ended")
            self.folder.fs.delete(self.folder.path(name), False)
