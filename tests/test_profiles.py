"""Client documents, profile merges and the counted broadcast bound."""

import json
import os
import tempfile
from riskflow.sources import profiles
from riskflow.sources.tables import read_client_documents

# Made-up exported client files: one lists a client twice and omits coordinates.
DOCS = {
    "clients-a.json": {"generated_at": "2024-04-01T10:00:00.000000Z", "total_clients": 2, "clients": [
        {"user_id": "u1", "accounts": ["acc-u1-0"], "trusted_devices": ["dev-u1-0"], "home_ip": "177.10.0.1",
         "home_latitude": -23.5, "home_longitude": -46.6},
        {"user_id": "u2", "accounts": ["acc-u2-0"], "trusted_devices": [], "home_ip": None},
    ]},
    "clients-b.json": {"generated_at": "2024-04-02T10:00:00Z", "total_clients": 3, "clients": [
        {"user_id": "u1", "accounts": ["acc-u1-1"], "trusted_devices": ["dev-u1-1"], "home_ip": "177.10.0.2",
         "home_latitude": -20.0, "home_longitude": -45.0},
    ]},
}


def write_docs(folder):
    for name, doc in DOCS.items():
        with open(os.path.join(folder, name), "w") as fh:
            json.dump(doc, fh, indent=2)


def test_client_documents_load_and_validate(spark):
    folder = tempfile.mkdtemp(prefix="clients-")
    write_docs(folder)
    files = read_client_documents(spark, folder)
    rows = sorted((r.file_name, r.user_id, r.home_latitude, r.home_longitude)
                  for r in profiles.load_clients(files).collect())
    assert rows == [("clients-a.json", "u1", -23.5, -46.6), ("clients-a.json", "u2", 0.0, 0.0),
                    ("clients-b.json", "u1", -20.0, -45.0)]
    bad = [(r.file_name, r.declared, r.listed) for r in profiles.validate_client_files(files).collect()]
    assert bad == [("clients-b.json", 3, 1)]


def test_upsert_prefers_newest_file_and_changelog(spark):
    folder = tempfile.mkdtemp(prefix="clients-")
    write_docs(folder)
    files = read_client_documents(spark, folder)
    changelog = spark.createDataFrame(
        [("u2", None, 0, 5, None),
         ("u3", '{"userId":"u3","trustedDevices":null}', 0, 6, None)],
        "key string, value string, partition int, offset bigint, record_time timestamp")
    got = {r.user_id: (r.source, r.trusted_devices) for r in profiles.upsert_profiles(files, changelog).collect()}
    assert got == {"u1": ("file", ["dev-u1-1"]), "u3": ("changelog", [])}
