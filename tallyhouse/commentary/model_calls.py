"""Call a language model from a Spark task using only the standard library."""

from __future__ import annotations

import json
import os
import time
import urllib.error
import urllib.request
from dataclasses import dataclass

_RETRYABLE_STATUS = {408, 429, 500, 502, 503, 504}
# Invalid API key, insufficient permissions, or unknown URL or model.
_MISCONFIGURED_STATUS = {401, 403, 404}


class WriterConfigurationError(RuntimeError):
    """A configuration error that fails the whole job, since no call can succeed until it is fixed."""


@dataclass(frozen=True)
class ChatModel:
    """Client for the model ``name`` at an HTTP chat-completions endpoint.

    The API key is read on the executor from the environment variable ``key_variable``,
    so it is never serialized with the job or exposed in a query plan.
    """

    url: str
    name: str
    key_variable: str | None = None
    timeout_seconds: float = 45
    retries: int = 2
    backoff_seconds: float = 1

    def __call__(self, instructions: str, packet: str) -> str:
        body = {
            "model": self.name,
            "response_format": {"type": "json_object"},
            "messages": [
                {"role": "system", "content": instructions},
                {"role": "user", "content": packet},
            ],
        }
        headers = {"Content-Type": "application/json"}
        if self.key_variable:
            if not os.environ.get(self.key_variable):
                raise WriterConfigurationError(
                    f"{self.key_variable} is not set on the executors"
                )
            headers["Authorization"] = f"Bearer {os.environ[self.key_variable]}"
        request = urllib.request.Request(self.url, json.dumps(body).encode(), headers)
        for attempt in range(self.retries):
            try:
                return self._send(request)
            except OSError as error:
                if not _is_retryable(error):
                    raise
                time.sleep(self.backoff_seconds * 2**attempt)
        return self._send(request)

    def _send(self, request: urllib.request.Request) -> str:
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return json.load(response)["choices"][0]["message"]["content"]
        except urllib.error.HTTPError as error:
            if error.code in _MISCONFIGURED_STATUS:
                raise WriterConfigurationError(
                    f"the endpoint answers with status {error.code}"
                ) from error
            raise


def _is_retryable(error: OSError) -> bool:
    """Return whether the error is transient: a network failure, throttling or a server error."""
    return (
        not isinstance(error, urllib.error.HTTPError) or error.code in _RETRYABLE_STATUS
    )
