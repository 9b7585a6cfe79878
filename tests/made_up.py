"""A small folder of made-up landed tables whose reports can be worked out by hand."""

import datetime

from storelens import schemas

_EXPORTS = [  # review_id, text, rating, date, user, thumbs, bank code, bank name, file, line
    ("r1", "good app", "5", "2024-01-10", "Ann", "3", "A", "Bank A", "f1", 1),
    ("r1", "good app!", "4", "2024-02-01", "Ann", "5", "A", "Bank A", "f2", 1),
    ("r2", "bad", "1", "2024-01-05", None, "x", "B", "Bank B", "f1", 2),
    ("r2", "bad", "1", "2024-01-05", None, "x", "B", "Bank B", "f1", 2),      # read twice
    ("r3", "N/A", "3", "2024-01-01", "Bo", "0", "A", "Bank A", "f1", 3),       # no text
    ("r4", "   ", "2", "2023-12-31", "Bo", "0", "A", "Bank A", "f1", 4),       # blank
    ("r5", "odd", "7", "2024-03-01", "Cy", "0", "b ", "Bank B", "f1", 5),      # no such rating
    ("r6", "ሰላም", "five", "10/01/2024", "Di", "0", "A", "Bank A", "f1", 6),    # unreadable rating and day
]


def at(day, hour=12, minute=0):
    return datetime.datetime(2024, 3, day, hour, minute)


def _payload(review, text, score, reply="null", votes=0, version="1.0", written="2024-03-01T09:00:00"):
    replied = '"2024-03-02T09:00:00"' if reply != "null" else "null"
    return (f'{{"reviewId":"{review}","userName":"u","content":"{text}","score":{score},"thumbsUpCount":{votes},'
            f'"reviewCreatedVersion":"{version}","at":"{written}","replyContent":{reply},"repliedAt":{replied}}}')


_LANDED = [  # run, package, lang, country, fetched, landed, payload
    (1, "app.a", "en", "et", at(5), at(5), _payload("x", "slow", 2)),
    (1, "app.a", "en", "et", at(5), at(5), _payload("y", "fine", 4, votes=7)),
    (2, "app.a", "en", "et", at(9), at(9), _payload("x", "slow, now fixed", 5, '"Thanks"', votes=3)),
    (3, "app.b", "am", "et", at(9), at(11), _payload("z", "other locale", 1)),
    (4, "app.z", "en", "et", at(9), at(9), _payload("q", "not registered", 3)),
]


def write(spark, folder):
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    save("review_exports", [(i, t, r, d, u, n, None, code, bank, "1.0", "Store", file, line)
                            for i, t, r, d, u, n, code, bank, file, line in _EXPORTS], schemas.REVIEW_EXPORTS)
    save("app_registry", [("A", "app.a", "Bank A"), ("B", "app.b", "Bank B")], schemas.APP_REGISTRY)
    save("review_payloads", [(run, f"p{run}", *rest) for run, *rest in _LANDED], schemas.REVIEW_PAYLOADS)
    save("app_payloads", [("app.a", "en", "et", at(9), '{"title":"A","score":3.5,"ratings":10,"reviews":4}')],
         schemas.APP_PAYLOADS)
    save("fetch_runs", [(run, app, lang, "et", "NEWEST", 100, at(day, 11), at(day, 12), tries, status, None)
                        for run, app, lang, day, tries, status in [
                            (1, "app.a", "en", 5, 1, "ok"), (2, "app.a", "en", 9, 3, "stopped"),
                            (3, "app.b", "am", 9, 1, "ok"), (5, "app.b", "en", 9, 2, "failed")]], schemas.FETCH_RUNS)
    save("fetch_pages", [(f"p{run}", run, None, at(9), 1) for run in (1, 2, 3)], schemas.FETCH_PAGES)
    return folder
