"""Live scan of the indicator REST service as a Spark data source.

``spark.read.format("indicator_rest")`` asks the service for each configured
indicator, one input partition per indicator, so the requests run in parallel
on the executors. Each request is a ``GET`` of the service's data endpoint
(option ``url``) with the database, the indicator and the comma-joined areas as
query parameters; periods are never sent (the service rejects long lists) and
are filtered afterwards.

The reader applies the service's retry rules: an attempt whose status is not
200 or whose body is not JSON is retried after ``backoff_base ** attempt``
seconds (2 s, then 4 s), up to ``max_attempts`` attempts in all; the first
usable attempt ends the request. Every attempt is returned as a row in the
layout of recorded answers (``api_responses``), so
:func:`panelyze.sources.responses.api_panel` turns a live scan into the panel
exactly as it does for recorded runs, and a failed request rejects its run.

A filter on ``request_indicator`` reaches the service: only those indicators are asked for.

A scan asks the service again on every Spark action, so pin it once (a
reliable ``checkpoint()`` or a written table) before using it more than once.
:func:`panelyze.plans.live.fetch_answers` writes the answers as they come and, run again
after a failure, asks only for what is still missing.

Options: ``url`` (the data endpoint, required), ``database`` (required),
``indicators`` (comma-separated, required), ``areas`` (comma-separated),
``timeout`` (seconds, default 30), ``max_attempts`` (default 3),
``backoff_base`` (default 2), ``run_id`` (default 0), and ``transport``: a
``module:function`` taking ``(url, timeout)`` and returning ``(status, body)``,
for services behind a proxy or for tests; the default uses ``urllib``.
"""

from __future__ import annotations

import datetime as dt
import http.client
import importlib
import time
import urllib.error
import urllib.parse
import urllib.request

from collections.abc import Iterable

from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from panelyze.functions.json_text import parse

ATTEMPT_SCHEMA = (
    "response_id bigint, request_id bigint, run_id bigint, request_indicator string, request_areas string, "
    "attempt int, http_status int, fetched_at timestamp, body string"
)


def request_url(endpoint: str, database: str, indicator: str, areas: list[str]) -> str:
    """URL of one request: database, indicator and comma-joined areas as query parameters."""
    query = {"DATABASE_ID": database, "INDICATOR": indicator}
    if areas:
        query["REF_AREA"] = ",".join(areas)
    return f"{endpoint}?{urllib.parse.urlencode(query, safe=',')}"


def urllib_transport(url: str, timeout: float) -> tuple[int | None, str | None]:
    """GET ``url``; (status, body), with (None, None) when no answer came or it broke off."""
    try:
        try:
            answer = urllib.request.urlopen(url, timeout=timeout)
        except urllib.error.HTTPError as refused:
            answer = refused
        with answer:
            return answer.status, answer.read().decode("utf-8", errors="replace")
    except (OSError, http.client.HTTPException):
        return None, None


def _load(spec: str):
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def _usable(status, body) -> bool:
    if status != 200:
        return False
    try:
        parse(body)
    except ValueError:
        return False
    return True


class IndicatorRestReader(DataSourceReader):
    """One partition per indicator; each yields the attempts of its request."""

    def __init__(self, options: dict):
        self.indicators = [i for i in options.get("indicators", "").split(",") if i]
        if not self.indicators:
            raise ValueError("option 'indicators' must name at least one indicator")
        self.wanted = set(self.indicators)
        self.areas = [a for a in options.get("areas", "").split(",") if a]
        missing = [k for k in ("url", "database") if not options.get(k)]
        if missing:
            raise ValueError(f"missing option(s): {', '.join(missing)}")
        self.endpoint = options["url"]
        self.database = options["database"]
        self.timeout = float(options.get("timeout", 30))
        self.max_attempts = int(options.get("max_attempts", 3))
        self.backoff_base = float(options.get("backoff_base", 2))
        self.run_id = int(options.get("run_id", 0))
        self.transport = options.get("transport", "")

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Ask only for the indicators that a filter on ``request_indicator`` leaves."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and f.attribute == ("request_indicator",):
                self.wanted &= {f.value} if isinstance(f, EqualTo) else set(f.value)
            else:
                yield f

    def partitions(self):
        return [InputPartition(i) for i, indicator in enumerate(self.indicators) if indicator in self.wanted]

    def read(self, partition):
        fetch = _load(self.transport) if self.transport else urllib_transport
        index = partition.value
        indicator = self.indicators[index]
        url = request_url(self.endpoint, self.database, indicator, self.areas)
        request_id = self.run_id * 1_000_000 + index
        for attempt in range(1, self.max_attempts + 1):
            status, body = fetch(url, self.timeout)
            yield (
                request_id * 10 + attempt,
                request_id,
                self.run_id,
                indicator,
                ",".join(self.areas),
                attempt,
                status,
                dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                body,
            )
            if _usable(status, body):
                return
            if attempt < self.max_attempts:
                time.sleep(self.backoff_base**attempt)


class IndicatorRestSource(DataSource):
    """``format("indicator_rest")``: attempts of one request per configured indicator."""

    @classmethod
    def name(cls) -> str:
        return "indicator_rest"

    def schema(self) -> str:
        return ATTEMPT_SCHEMA

    def reader(self, schema):
        return IndicatorRestReader(self.options)


def register(spark) -> None:
    """Make ``spark.read.format("indicator_rest")`` available in this session, with filters passed on to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(IndicatorRestSource)
