"""A made-up API for the REST data source tests: serves records from memory."""

import json

SIZES = {"/c0": 0, "/c50": 50, "/c120": 120}


def fetch(url, params, headers):
    path = url[url.rindex("/"):]
    if path == "/broken":
        return 200, '{"error": "made-up failure"}'
    if path == "/down":
        return 503, "<html>unavailable</html>"
    n = SIZES[path]
    off, lim = int(params["offset"]), int(params["limit"])
    recs = [{"_id": "id%04d" % i, "name": "Имя %d" % i} for i in range(off, min(n, off + lim))]
    return 200, json.dumps(recs, ensure_ascii=False)


def recent(url, params, headers):
    """Made-up deliveries; the second page fails as the header ``mode`` says."""
    bad = {"status": (500, "[]"), "object": (200, "{}"), "text": (200, "busy")}
    if params["offset"] == 50 and headers["mode"] in bad:
        return bad[headers["mode"]]
    records = ['{"delivery_id": "d%03d", "from": "%s", "sum": 12345678901234567.10}' % (i, params["from"])
               for i in range(params["offset"], min(120, params["offset"] + params["limit"]))]
    return 200, "[" + ",".join(records) + "]"
