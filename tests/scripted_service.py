"""A fake paginated service that returns synthetic records."""

import json
import sys
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark import cloudpickle

from sirenlake.sources.service import PagedService

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class FakeService(PagedService):
    """Serve ``records`` rows, with ``failures`` mapping page offsets to how many attempts fail.

    Each record echoes the request's filter and token so tests can verify what was sent.
    """

    records: int = 0
    failures: dict[int, int] = field(default_factory=dict)

    def send(self, request):
        if request.attempt <= self.failures.get(request.page_offset, 0):
            return [(None, "TimeoutError"), (200, '[{"cut": '), (503, "[]")][
                request.attempt % 3
            ]
        return super().send(request)

    def get(self, url, headers, timeout_seconds):
        query = dict(parse_qsl(urlsplit(url).query))
        offset = int(query["$offset"])
        limit = int(query["$limit"])
        page = [
            {
                "cad_incident_id": str(incident_id),
                "incident_datetime": "2025-06-01T00:00:00.000",
                "incident_dispatch_area": query.get("$where"),
                "zipcode": headers.get("X-App-Token"),
            }
            for incident_id in range(self.records)[offset : offset + limit]
        ]
        return 200, json.dumps(page)
