import hashlib
from pathlib import Path

import pytest

from curarium import ObjectStore, copy_and_tag, latest_version, plan_transfers
from curarium.model import GROUP, TRANSFER_LOCATIONS
from curarium.plans.transfers import publish_study_bundles
from curarium.sources.delivery import Delivery
from tests.support import DICTIONARY_SCHEMA, to_multiset, rows, table

MANIFEST_SCHEMA = (
    f"transfer_id bigint, molecular_id, {', '.join(TRANSFER_LOCATIONS)}, attempt int"
)


def md5(content):
    return hashlib.md5(content).hexdigest()


def populate_store(root, objects, hashed=False):
    store = ObjectStore(str(root), hashed)
    for key, content in objects.items():
        store.connect().write("scratch", key, [content])
    return store


def list_files(root):
    return {
        str(path.relative_to(root)): path
        for path in Path(root).rglob("*")
        if path.is_file()
    }


def test_metadata_columns_become_tags(spark):
    transfer = (1, "M1", "a", "b", "c", "d", None)
    (planned,) = plan_transfers(
        table(spark, MANIFEST_SCHEMA, transfer, transfer)
    ).collect()
    assert planned.tags == {"molecular_id": "M1", "attempt": None}
    assert plan_transfers(
        table(spark, MANIFEST_SCHEMA).drop("transfer_id", "attempt")
    ).isEmpty()


def test_manifest_validation_error_lists_missing_columns(spark):
    with pytest.raises(
        ValueError, match="lacks required columns: molecular_id, s3_prefix"
    ):
        plan_transfers(table(spark, MANIFEST_SCHEMA).drop("s3_prefix", "molecular_id"))


def test_each_transfer_gets_a_receipt_and_failures_are_isolated(spark, tmp_path):
    source = populate_store(
        tmp_path / "source", {"run/a.gz": b"first", "run/empty": b""}
    )
    manifest = table(
        spark,
        MANIFEST_SCHEMA,
        (1, "M1", "scratch", "run/empty", "vault", "x/a b+%.gz", 1),
        (2, "M2", "scratch", "run/a.gz", "vault", "x/a b+%.gz", None),
        (3, "M3", "scratch", "run/gone", "vault", "x/a b+%.gz", 1),
        (4, "", "scratch", "run/a.gz", "vault", "y", 1),
        (5, "M5", "scratch", "run/a.gz", None, "y", 1),
        (6, "M6", "scratch", "run/a.gz", "vault", "../../escaped", 1),
        (7, "M7", "scratch", "run/empty", "vault", "empty", 2),
    )
    receipts = copy_and_tag(
        plan_transfers(manifest),
        source,
        ObjectStore(str(tmp_path / "store")),
        str(tmp_path / "out"),
    )
    null_fields = (None, None, None, None)
    assert rows(receipts) == to_multiset(
        (1, "superseded", *null_fields),
        (2, "copied", "s3://vault/x/a b+%.gz", 5, md5(b"first"), 1),
        (3, "missing_source", *null_fields),
        (4, "missing_molecular_id", *null_fields),
        (5, "bad_location", *null_fields),
        (6, "failed", *null_fields),
        (7, "copied", "s3://vault/empty", 0, md5(b""), 2),
    )
    copies = {
        name: path.read_bytes() for name, path in list_files(tmp_path / "store").items()
    }
    assert copies == {"vault/x/a b+%.gz": b"first", "vault/empty": b""}
    assert not (tmp_path / "escaped").exists()
    assert len(list_files(source.root)) == 2


def test_restart_tags_existing_copies_and_copies_only_remaining_objects(
    spark, tmp_path
):
    contents = {f"k{size}": b"x" * size for size in range(20)}
    source = populate_store(tmp_path / "source", contents)
    destination = ObjectStore(str(tmp_path / "store"))
    plan = plan_transfers(
        table(
            spark,
            MANIFEST_SCHEMA,
            *[(n, "M1", "scratch", k, "vault", k, n) for n, k in enumerate(contents)],
        )
    )

    class InterruptedDelivery(Delivery):
        def record(self, step, transfers, attempts):
            if step.number == 1:
                raise InterruptedError
            super().record(step, transfers, attempts)

    interrupted = InterruptedDelivery(spark, source, destination, str(tmp_path / "out"))
    with pytest.raises(InterruptedError):
        interrupted.run(plan, instalments=3)
    original_inodes = {
        name: path.stat().st_ino for name, path in list_files(destination.root).items()
    }
    assert 0 < interrupted.objects().count() < len(original_inodes) < len(contents)

    restarted = Delivery(spark, source, destination, str(tmp_path / "out"))
    assert rows(restarted.run(plan), "status") == to_multiset(
        *[("copied",)] * len(contents)
    )
    copies = list_files(destination.root)
    assert {name: path.read_bytes() for name, path in copies.items()} == {
        f"vault/{k}": v for k, v in contents.items()
    }
    assert {
        name: copies[name].stat().st_ino for name in original_inodes
    } == original_inodes
    tags = {row.object_key: row.tags for row in restarted.objects().collect()}
    assert tags == {
        key: {"molecular_id": "M1", "attempt": str(n)} for n, key in enumerate(contents)
    }


def test_hashed_store_supports_arbitrary_keys(tmp_path):
    contents = {
        key: key.encode()
        for key in ("a", "a/b", "a/", "/a", "../up", "a//b", "é" * 600, "nul\0")
    }
    client = populate_store(tmp_path / "store", contents, hashed=True).connect()
    assert {key: b"".join(client.read("scratch", key)) for key in contents} == contents
    assert not client.exists("scratch/a", "b")


def test_interrupted_write_leaves_no_partial_files(tmp_path):
    def failing_chunks():
        yield b"half"
        raise ConnectionResetError

    with pytest.raises(ConnectionResetError):
        ObjectStore(str(tmp_path / "store")).connect().write(
            "vault", "key", failing_chunks()
        )
    assert not list_files(tmp_path)


def test_copy_within_same_store_bypasses_client_write(tmp_path, monkeypatch):
    client = populate_store(tmp_path / "store", {"a": b"content"}).connect()
    monkeypatch.setattr(type(client), "write", None)
    assert client.copy_from(client, ("scratch", "a"), "vault", "b") == (
        7,
        md5(b"content"),
    )
    assert (tmp_path / "store/vault/b").read_bytes() == (
        tmp_path / "store/scratch/a"
    ).read_bytes()


def test_bundle_is_complete_only_after_all_files_are_copied(spark, tmp_path):
    store = populate_store(
        tmp_path / "store",
        {"a": b"first", "b": b"", "c": b"third", "d": b"private", "e": b"other"},
    )
    records = [
        ("M1", "ST1", "1"),
        ("M2", "ST1", "1"),
        ("M3", "ST1", "0"),
        ("M4", "ST2", "1"),
        ("M5", "ST3", "1"),
    ]
    owners = [
        ("M3", "a"),
        ("M1", "a"),
        ("M1", "b"),
        ("M2", "c"),
        ("M1", "d"),
        ("M3", "d"),
        ("M4", "e"),
        ("M5", "gone"),
    ]
    inputs = {
        "registry_records": table(
            spark,
            f"molecular_id, study_id, data_is_public, {GROUP}, consent_scope, sex",
            *[(*record, "elm", "general", "male") for record in records],
        ),
        "field_dictionary": table(
            spark,
            DICTIONARY_SCHEMA,
            ("sex", "core_patient", None),
            ("study_id", "study", None),
        ),
        "transfer_manifest": table(
            spark,
            MANIFEST_SCHEMA,
            *[
                (n, owner, "scratch", key, None, None, 1)
                for n, (owner, key) in enumerate(owners)
            ],
        ),
    }
    for name, df in inputs.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    def publish():
        published = publish_study_bundles(
            spark, tmp_path, str(tmp_path / "out"), store_root=store.root
        )
        return published, latest_version(spark, str(tmp_path / "out"))

    # Create a file in place of a dataset directory so that its copy fails.
    blocking_file = tmp_path / "store/study-bundles/ST1/M2"
    blocking_file.parent.mkdir(parents=True)
    blocking_file.touch()
    assert rows(publish()[1].read("complete_bundles"), "study_id") == to_multiset(
        ("ST2",)
    )
    blocking_file.unlink()
    published, version = publish()
    assert rows(published.drop("bucket_name")) == to_multiset(
        ("a", "ST1", "M1", "ST1/M1/scratch/a", 5, md5(b"first"), 3, 2),
        ("b", "ST1", "M1", "ST1/M1/scratch/b", 0, md5(b""), 3, 2),
        ("c", "ST1", "M2", "ST1/M2/scratch/c", 5, md5(b"third"), 3, 2),
        ("e", "ST2", "M4", "ST2/M4/scratch/e", 5, md5(b"other"), 1, 1),
    )
    assert rows(version.read("complete_bundles"), "study_id") == to_multiset(
        ("ST1",), ("ST2",)
    )
    assert rows(version.read("annotations").drop("study_folder")) == to_multiset(
        *[(f"M{n}", "male") for n in (1, 2, 4)]
    )
    assert {key for (key,) in rows(version.read("checksums"), "bundle_key")} == set(
        list_files(blocking_file.parents[1])
    )
