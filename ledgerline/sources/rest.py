"""A Spark data source that reads a paginated REST collection on the executors.

``spark.read.format("rest_pages")`` with options:

* ``url`` -- base URL; ``endpoint`` -- collection path (``/couriers``, ``/deliveries``)
* ``sort_field``, ``sort_direction`` -- passed through as request parameters
* ``limit`` -- page size (default 50)
* ``from`` / ``to`` -- optional time range, sent as ``from`` and ``to``
* ``partitions`` -- number of parallel readers (default 1)
* ``headers`` -- JSON object of request headers (credentials belong here, given
  by the caller; nothing is looked up)
* ``fetcher`` -- optional ``module:function`` replacing the HTTP call; it takes
  ``(url, params, headers)`` and returns ``(status, body_text)``

The total size is unknown, so reader ``i`` of ``N`` fetches pages ``i, i+N, i+2N,
...`` until it gets an empty page; this assumes full pages and a stable sort order,
which the sort options provide.  With one partition the reader advances by the
rows actually received, so a short page does not skip records.  A status other than
200, or a body that is not a JSON array, fails the read.

Each row is ``(endpoint, page_offset, position, object_value, fetched_at)`` where
``object_value`` is the record's JSON text as the API sent it, so numbers keep their digits.
"""

from __future__ import annotations

import datetime as _dt
import importlib
import json
import urllib.parse
import urllib.request

from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

SCHEMA = StructType([
    StructField("endpoint", StringType()),
    StructField("page_offset", IntegerType()),
    StructField("position", IntegerType()),
    StructField("object_value", StringType()),
    StructField("fetched_at", TimestampNTZType()),
])


class PageError(RuntimeError):
    """The API answered with an error status or a body that is not a JSON array."""


def array_texts(body: str) -> list[str]:
    """The text of each element of a JSON array; fails for any other text."""
    if not isinstance(json.loads(body), list):
        raise ValueError("not an array")
    decoder, space, texts = json.JSONDecoder(), " \t\n\r", []
    at = body.index("[") + 1
    while True:
        while body[at] in space or body[at] == ",":
            at += 1
        if body[at] == "]":
            return texts
        _, end = decoder.raw_decode(body, at)
        texts.append(body[at:end])
        at = end


def http_fetch(url: str, params: dict, headers: dict) -> tuple[int, str]:
    full = f"{url}?{urllib.parse.urlencode(params)}" if params else url
    req = urllib.request.Request(full, headers=headers)
    try:
        with urllib.request.urlopen(req, timeout=60) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")


def _resolve(spec: str | None):
    if not spec:
        return http_fetch
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


class _Stride(InputPartition):
    def __init__(self, index: int, count: int):
        self.index, self.count = index, count


class RestPagesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options.get("url", "")
        self.endpoint = options.get("endpoint", "")
        self.limit = int(options.get("limit", "50"))
        self.n = max(1, int(options.get("partitions", "1")))
        self.headers = json.loads(options.get("headers", "{}"))
        self.fetcher_spec = options.get("fetcher")
        self.params = {k: options[k] for k in ("sort_field", "sort_direction", "from", "to")
                       if options.get(k)}

    def partitions(self):
        return [_Stride(i, self.n) for i in range(self.n)]

    def _page(self, fetch, offset: int) -> list[str]:
        params = dict(self.params, limit=self.limit, offset=offset)
        status, body = fetch(self.url + self.endpoint, params, self.headers)
        if status != 200:
            raise PageError(f"{self.endpoint} offset {offset}: HTTP {status}")
        try:
            return array_texts(body)
        except ValueError as exc:
            raise PageError(f"{self.endpoint} offset {offset}: body is not a JSON array") from exc

    def read(self, partition: _Stride):
        fetch = _resolve(self.fetcher_spec)
        page_no = partition.index
        offset = 0
        while True:
            if self.n > 1:
                offset = page_no * self.limit
            records = self._page(fetch, offset)
            if not records:
                return
            at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
            for pos, rec in enumerate(records):
                yield (self.endpoint, offset, pos, rec, at)
            if self.n > 1:
                page_no += self.n
            else:
                offset += len(records)


class RestPagesDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "rest_pages"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return RestPagesReader(self.options)


def register(spark) -> None:
    """Make ``spark.read.format("rest_pages")`` available in this session."""
    spark.dataSource.register(RestPagesDataSource)


def as_raw_log(pages, start_id: int = 0, *more: str):
    """Raw log rows ``id, object_value, update_ts`` from a ``rest_pages`` read, with ``more`` of its columns.

    A record's place in the sorted collection is its page offset plus its
    position, so ids follow the collection order without a sort or a shuffle.
    """
    return pages.select(
        (F.lit(start_id) + F.col("page_offset") + F.col("position") + 1).cast("long").alias("id"),
        "object_value", F.col("fetched_at").alias("update_ts"), *more)
