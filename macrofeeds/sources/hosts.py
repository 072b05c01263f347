"""Schedule concurrent requests within a task, with at most one in flight per host."""

import heapq
import time
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_COMPLETED, Executor, Future, wait
from itertools import islice

MAX_QUEUED_REQUESTS = 100_000

_MAX_WAIT_SECONDS = 1.0


class HostScheduler:
    """Rate-limits a task's `requests` using one queue per `host`.

    `fetch` returns a request's response and the cooldown in seconds for its host. Up to
    `MAX_QUEUED_REQUESTS` requests are buffered, so a slow host does not block the others until its
    backlog fills the buffer.
    """

    def __init__(
        self,
        requests: Iterator[dict],
        fetch: Callable[[dict], tuple[dict, float]],
        pool: Executor,
        connections: int,
    ) -> None:
        self._requests = requests
        self._ask = fetch
        self._pool = pool
        self._connections = connections
        self._queues: dict[str, deque[dict]] = {}
        self._resting: list[tuple[float, str]] = []
        self._asked: dict[Future, str] = {}
        self._n_waiting = 0

    def add(self, request: dict) -> None:
        """Append a request to its host's queue."""
        if request["host"] not in self._queues:
            heapq.heappush(self._resting, (time.monotonic(), request["host"]))
        self._queues.setdefault(request["host"], deque()).append(request)
        self._n_waiting += 1

    def start(self) -> bool:
        """Submit requests to ready hosts. Return False once all requests and cooldowns are done."""
        for request in islice(
            self._requests, max(MAX_QUEUED_REQUESTS - self._n_waiting, 0)
        ):
            self.add(request)
        while self._seconds_to_next() <= 0:
            _, host = heapq.heappop(self._resting)
            if self._queues[host]:
                self._asked[
                    self._pool.submit(self._ask, self._queues[host].popleft())
                ] = host
                self._n_waiting -= 1
            else:
                del self._queues[host]
        return bool(self._queues)

    def answers(self) -> list[dict]:
        """Wait for the next responses, timing out no later than when another host is ready."""
        timeout = max(self._seconds_to_next(), 0)
        if not self._asked:
            time.sleep(timeout)
        return [*map(self._settle, wait(self._asked, timeout, FIRST_COMPLETED).done)]

    def last_answers(self) -> list[dict]:
        """Wait for all in-flight requests and return their responses."""
        return [*map(self._settle, list(self._asked))]

    def _settle(self, future: Future) -> dict:
        response, cooldown_seconds = future.result()
        heapq.heappush(
            self._resting,
            (time.monotonic() + cooldown_seconds, self._asked.pop(future)),
        )
        return response

    def _seconds_to_next(self) -> float:
        if not self._resting or len(self._asked) >= self._connections:
            return _MAX_WAIT_SECONDS
        return min(self._resting[0][0] - time.monotonic(), _MAX_WAIT_SECONDS)
