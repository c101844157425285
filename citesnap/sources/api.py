"""A Spark data source for the paged open-data API that publishes the citations.

Read with::

    spark.dataSource.register(CitationApiDataSource)
    raw = (spark.read.format("citation_api")
           .option("url", "https://host/resource.json")
           .option("paginate", "true").option("partitions", "8")
           .load())

Options:

* ``url`` (required), ``app_token`` (sent as ``X-App-Token``), ``timeout`` (seconds, default 60);
* ``limit`` (single request, default 50000) or ``paginate`` = true with
  ``page_size`` (default 50000) and ``partitions`` (default 1);
* filters, applied by the server: ``open_only``, ``camera_only``,
  ``issue_start_date``, ``issue_end_date`` (inclusive days);
* ``transport``: ``module:function`` taking ``(url, params, headers, timeout)``
  and returning ``(status, body_text)``; default :func:`http_transport`.
  :func:`replay_transport` serves recorded responses from a folder instead.

With ``push_filters`` = true (and ``spark.sql.python.filterPushdown.enabled``
set, which Spark requires for a reader that accepts filters), equality and
IN filters on the raw text fields are sent in ``$where`` when the transport
applies server-side filters (``supports_where``); other filters stay in Spark.

Paging: partition i of P requests pages i, i+P, i+2P, ... and stops at its
first short or empty page, so P tasks fetch in parallel on the executors.
Each row carries ``_seq`` = page offset + position in the page, the arrival
order the cleaning step uses. Requests order by issue date and then key, a
total order, so pages do not overlap while the remote data is unchanged.
An HTTP error or a body that is not a JSON array raises.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import os
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from citesnap.schemas import RECORD_FIELDS

DEFAULT_LIMIT = 50000
DEFAULT_TIMEOUT = 60
# Violation labels the server filter treats as camera violations.
CAMERA_LABELS = ("PHTO SCHOOL ZN SPEED VIOLATION", "FAILURE TO STOP AT RED LIGHT", "BUS LANE VIOLATION")


def _day_after(day: str) -> dt.date:
    return dt.date.fromisoformat(day) + dt.timedelta(days=1)


# The reader's filter options, each with the clause the server understands.
FLAG_CLAUSES = {
    "camera_only": "violation in ({})".format(", ".join(f"'{label}'" for label in CAMERA_LABELS)),
    "open_only": "amount_due > 0",
}
DAY_CLAUSES = {
    "issue_start_date": lambda day: f"issue_date >= '{dt.date.fromisoformat(day)}T00:00:00'",
    "issue_end_date": lambda day: f"issue_date < '{_day_after(day)}T00:00:00'",
}


def is_on(value: object) -> bool:
    return str(value).lower() in ("1", "true", "yes")


def option_clauses(options: dict[str, str]) -> list[str]:
    """Server-side clauses of the filter options that are set; both issue days belong to the range."""
    days = {name: options[name] for name in DAY_CLAUSES if options.get(name)}
    if len(days) == 2 and _day_after(days["issue_end_date"]) <= dt.date.fromisoformat(days["issue_start_date"]):
        raise ValueError(f"the issue range {' to '.join(days.values())} is empty")
    return [c for name, c in FLAG_CLAUSES.items() if is_on(options.get(name))] + [DAY_CLAUSES[n](d) for n, d in days.items()]


def page_request(clauses: list[str], size: int = DEFAULT_LIMIT, offset: int | None = None) -> dict[str, str]:
    """One request in the service's protocol: newest issue dates first, ties by citation key."""
    optional = {"$offset": None if offset is None else str(offset), "$where": " AND ".join(clauses)}
    return {"$order": "issue_date DESC, summons_number ASC", "$limit": str(size)} | {k: v for k, v in optional.items() if v}


def http_transport(url: str, params: dict[str, str], headers: dict[str, str], timeout: float) -> tuple[int, str]:
    """One blocking GET; returns the status and the body text."""
    full = f"{url}?{urllib.parse.urlencode(params)}"
    request = urllib.request.Request(full, headers=headers)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")


http_transport.supports_where = True


def replay_transport(url: str, params: dict[str, str], headers: dict[str, str], timeout: float) -> tuple[int, str]:
    """Serve a recorded response: ``url`` is a folder holding ``offset_<n>.json`` per page offset.

    An offset without a recording answers an empty page.
    """
    path = os.path.join(url, f"offset_{int(params.get('$offset', '0'))}.json")
    if not os.path.exists(path):
        return 200, "[]"
    with open(path, encoding="utf-8") as fh:
        return 200, fh.read()


# Recorded pages are served as recorded, so filters stay with Spark.
replay_transport.supports_where = False


def _quote(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def where_clause(f: Filter) -> str | None:
    """A server-side predicate for an exact-text filter on a record field, or None if it cannot be pushed.

    Only equality and IN on the raw text fields are pushed: the service
    compares the same raw text Spark would, so the result is unchanged.
    """
    column = f.attribute[0] if len(f.attribute) == 1 else None
    if column not in RECORD_FIELDS:
        return None
    if isinstance(f, EqualTo) and isinstance(f.value, str):
        return f"{column} = {_quote(f.value)}"
    if isinstance(f, In) and f.value and all(isinstance(v, str) for v in f.value):
        return f"{column} in ({', '.join(_quote(v) for v in f.value)})"
    return None


def _load_transport(spec: str | None):
    if not spec:
        return http_transport
    module, _, attr = spec.partition(":")
    return getattr(importlib.import_module(module), attr)


def _text(value) -> str | None:
    """A JSON value as record text: numbers keep their shortest decimal form, null stays null."""
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float, str)):
        return str(value) if not isinstance(value, float) else repr(value)
    return json.dumps(value)


def parse_page(body: str) -> list[dict]:
    """The records of one response body; anything but a JSON array raises."""
    records = json.loads(body)
    if not isinstance(records, list):
        raise ValueError("API response is not a JSON array of records")
    return records


class PagePartition(InputPartition):
    def __init__(self, index: int, count: int):
        super().__init__(index)
        self.index = index
        self.count = count


class CitationApiReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.options = options
        self.pushed: list[str] = []

    def _flag(self, name: str) -> bool:
        return is_on(self.options.get(name))

    def partitions(self) -> list[InputPartition]:
        count = int(self.options.get("partitions", "1")) if self._flag("paginate") else 1
        return [PagePartition(i, count) for i in range(count)]

    def _request(self, limit: int, offset: int | None) -> list[dict]:
        params = page_request(option_clauses(self.options) + self.pushed, limit, offset)
        headers = {"Accept": "application/json"}
        if self.options.get("app_token"):
            headers["X-App-Token"] = self.options["app_token"]
        transport = _load_transport(self.options.get("transport"))
        status, body = transport(self.options["url"], params, headers, float(self.options.get("timeout", DEFAULT_TIMEOUT)))
        if status != 200:
            raise RuntimeError(f"API request failed with HTTP {status} at offset {offset}")
        return parse_page(body)

    def _rows(self, records: list[dict], offset: int) -> Iterator[tuple]:
        for pos, rec in enumerate(records):
            yield (*[_text(rec.get(f)) for f in RECORD_FIELDS], offset + pos)

    def read(self, partition: PagePartition) -> Iterator[tuple]:
        if not self._flag("paginate"):
            yield from self._rows(self._request(int(self.options.get("limit", DEFAULT_LIMIT)), None), 0)
            return
        size = int(self.options.get("page_size", DEFAULT_LIMIT))
        page = partition.index
        while True:
            offset = page * size
            records = self._request(size, offset)
            yield from self._rows(records, offset)
            if len(records) < size:
                return
            page += partition.count


class CitationApiFilteringReader(CitationApiReader):
    """The reader with server-side filtering (chosen with the ``push_filters`` option)."""

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Send filters to the server as ``$where`` where it can apply them; Spark applies all of them again.

        The server compares amounts and dates by value, so it may return more
        rows than the text comparison keeps. Takes effect when
        ``spark.sql.python.filterPushdown.enabled`` is true.
        """
        transport = _load_transport(self.options.get("transport"))
        if getattr(transport, "supports_where", False):
            self.pushed += [clause for f in filters if (clause := where_clause(f))]
        yield from filters


class CitationApiDataSource(DataSource):
    """Raw records from the paged API: the ten record fields as text, plus the arrival order ``_seq``."""

    @classmethod
    def name(cls) -> str:
        return "citation_api"

    def schema(self) -> str:
        return ", ".join(f"{f} string" for f in RECORD_FIELDS) + ", _seq bigint"

    def reader(self, schema) -> DataSourceReader:
        options = dict(self.options)
        if str(options.get("push_filters", "false")).lower() == "true":
            return CitationApiFilteringReader(options)
        return CitationApiReader(options)
