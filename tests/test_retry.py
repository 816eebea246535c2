"""Replies that break off are tried again and end as transient."""

import http.client

from haulwise.operators.delivery import RetryPolicy, post_with_retry


def test_incomplete_reply_is_transient():
    class Broken:
        calls = 0

        def post(self, endpoint, body, key, attempt):
            self.calls += 1
            raise http.client.IncompleteRead(b"")

    transport = Broken()
    status, code, _, attempts = post_with_retry(transport, "/v1/trace", "{}", "k", RetryPolicy(max_attempts=3, base_delay=0))
    assert (status, code, attempts, transport.calls) == ("failed_transient", None, 3, 3)
