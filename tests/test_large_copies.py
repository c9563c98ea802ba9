import hashlib
import os
import random

import pytest

from curarium import ObjectStore, copy_and_tag, plan_transfers
from curarium.sources import large_copies, multipart, object_store
from tests.support import table

MANIFEST_SCHEMA = "transfer_id bigint, molecular_id, s3_bucket, s3_prefix, s3_destination_bucket, s3_destination_prefix"
PART_SIZE = 1000
CONTENT = random.Random(1).randbytes(20 * PART_SIZE + 7)
CHECKSUM = hashlib.md5(CONTENT).hexdigest()


class CopyHarness:
    """Copy a large and a small object, recording which task copied each part of the large one."""

    def __init__(self, spark, folder, monkeypatch):
        self.folder = folder
        self.copy = folder / "store/vault/large"
        self.stores = ObjectStore(str(folder / "source")), ObjectStore(
            str(folder / "store")
        )
        self.stores[0].connect().write("scratch", "large", [CONTENT])
        self.stores[0].connect().write("scratch", "small", [CONTENT[:PART_SIZE]])
        transfers = [
            (n, "M1", "scratch", key, "vault", key)
            for n, key in enumerate(["large", "small"])
        ]
        self.plan = plan_transfers(table(spark, MANIFEST_SCHEMA, *transfers))
        self.monkeypatch = monkeypatch
        self.copy_part = large_copies._copy_part

    def run(self, failing_from=len(CONTENT), out="out"):
        """Run the copy and return the large object's receipt and a map of newly copied part offsets to tasks.

        Parts at or after the ``failing_from`` offset fail with a simulated connection error.
        """
        log_path = self.folder / "copied"
        copy_part = self.copy_part

        def copy_part_spy(source, destination, name, offset, *args):
            if offset >= failing_from:
                raise OSError("the connection was lost")
            checksum, is_new = copy_part(source, destination, name, offset, *args)
            with open(log_path, "a") as file:
                file.write(f"{offset} {os.getpid()}-{id(source)}\n" * is_new)
            return checksum, is_new

        log_path.write_text("")
        self.monkeypatch.setattr(large_copies, "_copy_part", copy_part_spy)
        receipts_df = copy_and_tag(
            self.plan, *self.stores, str(self.folder / out), part_bytes=PART_SIZE
        ).sort("transfer_id")
        large_receipt, small_receipt = receipts_df.collect()
        assert small_receipt.status == "copied"
        return large_receipt, {
            int(offset): task
            for offset, task in map(str.split, log_path.read_text().splitlines())
        }


@pytest.fixture
def copier(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(object_store, "RETRY_PAUSES", (0,))
    monkeypatch.setattr(object_store, "CHUNK_BYTES", 300)
    return CopyHarness(spark, tmp_path, monkeypatch)


@pytest.mark.parametrize(
    "staging", [multipart.SharedFile, multipart.StagedMultipartUpload]
)
def test_multipart_copy_is_split_across_tasks_and_resumes_after_failure(
    copier, monkeypatch, staging
):
    monkeypatch.setattr(multipart, "SharedFile", staging)
    receipt, initial_parts = copier.run(failing_from=12 * PART_SIZE)
    assert (receipt.status, copier.copy.exists(), len(initial_parts)) == (
        "failed",
        False,
        12,
    )
    assert len(set(initial_parts.values())) > 1

    receipt, resumed_parts = copier.run()
    assert sorted(resumed_parts) == list(range(12 * PART_SIZE, len(CONTENT), PART_SIZE))
    assert (receipt.status, receipt.size_bytes, receipt.content_md5) == (
        "copied",
        len(CONTENT),
        CHECKSUM,
    )
    assert copier.copy.read_bytes() == CONTENT


def test_rerun_recopies_only_corrupt_parts_and_only_verifies_completed_objects(copier):
    copier.run(failing_from=12 * PART_SIZE)
    with max(
        (copier.folder / "store.incoming").iterdir(),
        key=lambda path: path.stat().st_size,
    ).open("r+b") as staged:
        staged.seek(3 * PART_SIZE + 5)
        staged.write(b"damage")
    assert (copier.run()[0].status, copier.copy.exists()) == ("failed", False)
    receipt, parts = copier.run()
    assert (receipt.content_md5, list(parts), copier.copy.read_bytes()) == (
        CHECKSUM,
        [3 * PART_SIZE],
        CONTENT,
    )
    receipt, parts = copier.run(out="untagged")
    assert (receipt.content_md5, parts) == (CHECKSUM, {})


def test_staged_parts_are_not_reused_after_source_changes(copier):
    copier.run(failing_from=12 * PART_SIZE)
    copier.stores[0].connect().write("scratch", "large", [CONTENT[::-1]])
    assert len(copier.run()[1]) == 21
    assert copier.copy.read_bytes() == CONTENT[::-1]
