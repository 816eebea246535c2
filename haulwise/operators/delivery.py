"""Delivery of documents to a partner endpoint, at least once.

``deliver`` posts one JSON document per row and returns one result row per
natural key: final status, last reply code and body, and attempts made.

Execution model
---------------
* Ship IDs are dealt to ``max_in_flight`` partitions of about equal size and
  sorted by document time inside each, so a Ship ID's documents go out in time
  order and no more than ``max_in_flight`` requests are ever in flight (one
  sequential sender per partition).  Keep speculative execution off.
* Each partition opens one transport (one connection pool) and streams its
  rows through ``mapInPandas`` in Arrow batches.
* Transient replies (3xx, 408, 425, 429, 5xx, no reply) are retried with
  jittered exponential backoff; any other non-2xx code is a permanent
  rejection.  Redirects are never followed.
* The result is lazy: callers must write it once and read the written copy,
  because every evaluation would post again.  Task retries after an executor
  loss can repeat a request; the partner sees at-least-once delivery, which
  the ledger and natural keys make safe to absorb.
"""

from __future__ import annotations

import http.client
import random
import time
from dataclasses import dataclass, field
from typing import Callable, Iterator, Optional, Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwise import schemas

TRANSIENT_CODES = frozenset({408, 425, 429})
#: Bins of small groups for each sender, when documents are dealt to senders.
BINS_PER_SENDER = 20


def classify(code: Optional[int]) -> str:
    """Status of a reply code; None means no reply (transport error)."""
    if code is None:
        return "failed_transient"
    if 200 <= code <= 299:
        return "sent"
    if 300 <= code <= 399 or code in TRANSIENT_CODES or 500 <= code <= 599:
        return "failed_transient"
    return "failed_permanently"


@dataclass(frozen=True)
class Reply:
    code: Optional[int]
    body: Optional[str]


class Transport(Protocol):
    """Posts one document; raises ``OSError`` when no reply arrives."""

    def post(self, endpoint: str, body: str, natural_key: str, attempt: int) -> Reply: ...


@dataclass(frozen=True)
class RetryPolicy:
    """Total attempts per document and the backoff between them."""

    max_attempts: int = 5
    base_delay: float = 1.0
    max_delay: float = 16.0
    jitter: bool = True

    def delay(self, failed_attempt: int) -> float:
        d = min(self.max_delay, self.base_delay * (2 ** (failed_attempt - 1)))
        return random.uniform(0, d) if self.jitter and d > 0 else d


def post_with_retry(
    transport: Transport, endpoint: str, body: str, key: str, policy: RetryPolicy,
    sleep: Callable[[float], None] = time.sleep,
) -> tuple[str, Optional[int], Optional[str], int]:
    """(status, code, body, attempts) after at most ``policy.max_attempts`` tries.

    Exhausted retries report status failed_transient with a NULL code.
    """
    last_body = None
    for attempt in range(1, policy.max_attempts + 1):
        try:
            reply = transport.post(endpoint, body, key, attempt)
        except (OSError, http.client.HTTPException) as exc:
            reply = Reply(None, f"{type(exc).__name__}: {exc}")
        status = classify(reply.code)
        last_body = reply.body
        if status != "failed_transient":
            return status, reply.code, reply.body, attempt
        if attempt < policy.max_attempts:
            wait = policy.delay(attempt)
            if wait > 0:
                sleep(wait)
    return "failed_transient", None, last_body, policy.max_attempts


@dataclass(frozen=True)
class RuleTransport:
    """A transport that answers from a function of (natural_key, attempt).

    The rule returns ``(code, body)``, or ``None`` for no reply.  Useful for
    rehearsals and dry runs where no partner endpoint should be called.
    """

    rule: Callable[[str, int], Optional[tuple[int, str]]]
    calls: list = field(default_factory=list, compare=False, repr=False)

    def post(self, endpoint: str, body: str, natural_key: str, attempt: int) -> Reply:
        answer = self.rule(natural_key, attempt)
        if answer is None:
            raise ConnectionError("no reply")
        return Reply(int(answer[0]), answer[1])


@dataclass(frozen=True)
class HttpTransport:
    """JSON POST to ``base_url + endpoint`` with fixed headers; no redirects.

    The natural key goes out as an ``Idempotency-Key`` header so a partner
    can drop the repeats that at-least-once delivery may produce.
    """

    base_url: str
    headers: tuple = ()
    timeout: float = 30.0

    def post(self, endpoint: str, body: str, natural_key: str, attempt: int) -> Reply:
        import urllib.error
        import urllib.request

        class _NoRedirect(urllib.request.HTTPRedirectHandler):
            def redirect_request(self, *args, **kwargs):
                return None

        opener = urllib.request.build_opener(_NoRedirect)
        req = urllib.request.Request(
            self.base_url.rstrip("/") + endpoint,
            data=body.encode("utf-8"),
            method="POST",
            headers={"Content-Type": "application/json", "Idempotency-Key": natural_key, **dict(self.headers)},
        )
        try:
            with opener.open(req, timeout=self.timeout) as resp:
                return Reply(resp.status, resp.read().decode("utf-8", "replace"))
        except urllib.error.HTTPError as err:
            return Reply(err.code, err.read().decode("utf-8", "replace"))
        except urllib.error.URLError as err:
            raise ConnectionError(str(err.reason)) from err


def balanced_sender(docs: DataFrame, group_col: str, senders: int) -> Column:
    """The sender, from 0, of each row of ``docs``: one for all rows of a group, and about as many rows for each.

    The largest groups are dealt one by one, the others in bins of many: the
    largest first, each to the sender with the fewest rows so far.  So a sender
    has at most the average and one group or bin.
    However many groups there are, only ``2 * BINS_PER_SENDER * senders`` sizes are collected.
    """
    bins = BINS_PER_SENDER * senders
    group = F.coalesce(F.col(group_col).cast("string"), F.lit(""))
    of_bin = F.pmod(F.xxhash64(group), F.lit(bins)).cast("int")
    sizes = docs.groupBy(group.alias("group")).agg(F.count(F.lit(1)).alias("n"))
    largest = {r["group"]: r["n"] for r in sizes.orderBy(F.desc("n"), "group").limit(bins).collect()}
    alone = sizes["group"].isin(list(largest))
    rest = sizes.where(~alone).groupBy(F.pmod(F.xxhash64("group"), F.lit(bins)).alias("bin")).agg(F.sum("n").alias("n"))
    units = [*largest.items(), *((r["bin"], r["n"]) for r in rest.collect())]
    load, sender = [0] * senders, {}
    for unit, n in sorted(units, key=lambda u: -u[1]):
        sender[unit] = load.index(min(load))
        load[sender[unit]] += n
    shared = F.array(*[F.lit(sender.get(b, b % senders)) for b in range(bins)])[of_bin]
    if not largest:
        return shared
    own = F.create_map(*[F.lit(x) for g in largest for x in (g, sender[g])])
    return F.coalesce(F.element_at(own, group), shared)


def deliver(
    docs: DataFrame,
    endpoint: str,
    transport_factory: Callable[[], Transport],
    *,
    max_in_flight: int = 5,
    retry: RetryPolicy = RetryPolicy(),
    group_col: str = "load_number",
    order_col: str = "order_ts",
) -> DataFrame:
    """Post each row's ``payload_json``; one ``DELIVERY_RESULT`` row per input row.

    ``docs`` needs ``pipeline``, ``natural_key``, ``payload_json``, the group
    column (Ship ID) and the order column.  Give it one row per key.  Groups
    are counted first, so ``docs`` is best a written table.
    """
    policy = retry

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for pdf in batches:
            out = []
            for pipeline, key, body in zip(pdf["pipeline"], pdf["natural_key"], pdf["payload_json"]):
                status, code, text, attempts = post_with_retry(transport, endpoint, body, key, policy)
                out.append((pipeline, key, status, code, text, attempts))
            res = pd.DataFrame(out, columns=[f.name for f in schemas.DELIVERY_RESULT.fields])
            res["response_code"] = res["response_code"].astype("Int32")
            res["attempts"] = res["attempts"].astype("int32")
            yield res

    return (
        docs.select("pipeline", "natural_key", "payload_json", group_col, order_col)
        .repartitionById(max_in_flight, balanced_sender(docs, group_col, max_in_flight))
        .sortWithinPartitions(group_col, order_col, "natural_key")
        .select("pipeline", "natural_key", "payload_json")
        .mapInPandas(send, schemas.DELIVERY_RESULT)
    )
