import json

import pytest

from ledgerline.sources import rest


@pytest.fixture(scope="module")
def reader(spark):
    rest.register(spark)

    def read(endpoint, partitions):
        return (spark.read.format("rest_pages").option("url", "http://api.invalid")
                .option("endpoint", endpoint).option("partitions", str(partitions))
                .option("fetcher", "tests.fake_api:fetch").load())
    return read


@pytest.mark.parametrize("endpoint,n", [("/c0", 0), ("/c50", 50), ("/c120", 120)])
@pytest.mark.parametrize("partitions", [1, 3])
def test_every_record_once(reader, endpoint, n, partitions):
    rows = reader(endpoint, partitions).collect()
    ids = sorted(json.loads(r["object_value"])["_id"] for r in rows)
    assert ids == ["id%04d" % i for i in range(n)]
    assert all("Имя" in r["object_value"] for r in rows)


@pytest.mark.parametrize("endpoint", ["/broken", "/down"])
def test_bad_pages_fail_the_read(reader, endpoint):
    with pytest.raises(Exception):
        reader(endpoint, 1).collect()


def test_raw_log_ids_follow_collection_order(reader):
    rows = rest.as_raw_log(reader("/c120", 3), start_id=10).collect()
    assert sorted(r["id"] for r in rows) == list(range(11, 131))
    by_id = {r["id"]: json.loads(r["object_value"])["_id"] for r in rows}
    assert by_id[11] == "id0000" and by_id[130] == "id0119"
