"""Small edge-case tables. All names, posts, messages and malformed files are synthetic test data."""

import json
from datetime import datetime, timedelta

import numpy as np

from tests.files import riff_chunk, notebook, wav

MOVIES = [
    (1, "Velmora (2001)", "Drama|drama||Comedy "),
    (2, "Velmora (2001)", None),
    (3, "100% ÉLAN (a.b)", "Comedy"),
    (4, "Quorrin, The ", ""),
    (5, "Unrated 🙂 Film", "Western|"),
    (6, "", "Drama"),
    (2**40, "Captain Orrek (2009)", "Drama"),
]

RATINGS = [
    (1, 1, 5.0, 10),
    (1, 1, 5.0, 10),
    (1, 1, 1.0, 9),
    (1, 3, 2.0, 20),
    (1, 3, 4.5, 20),
    (1, 3, None, 30),
    (1, 99, 5.0, 5),
    (2, 2, 0.5, 1),
    (2, 6, 3.0, -1),
    (2, 99, 4.0, 5),
    (3, 4, None, 1),
    (-4, 2**40, 4.0, 1),
    (-4, 6, 4.0, 1),
    (2**50, 3, 3.0, 1),
    (2**50, 1, 5.0, 1),
    (7, 77, 2.5, 1),
]

TASTE_LISTS = [
    (1, 2, "velmora", 5.0),
    (1, 1, "(2001)", 0.0),
    (1, 3, "100% élan", 3.5),
    (2, 1, "Velmora", 5.0),
    (2, 2, ".*", 5.0),
    (3, 5, "", 1.0),
    (3, 4, "🙂", 2.0),
    (3, 3, "a.", 3.0),
    (4, 1, "the", 4.0),
    (4, 2, "r", 0.5),
    (4, 3, "d 🙂 f", 2.5),
]

POSTS = [
    (post_id, polarity, "Mon Jan 01", None, "someone", text)
    for post_id, polarity, text in [
        (1, "4", "Good good day, the best"),
        (1, "4", "Good good day, the best"),
        (1, "0", "bad day"),
        (2, " 4", "Don't stop the café_1 🙂 good"),
        (3, "04", None),
        (4, "n/a", "the the bad"),
        (5, None, ""),
        (6, "-4", "awful\tand\nbad"),
        (7, "4.0", "so so"),
        (10, "4", "good " * 1500),
        (10, "4", "good " * 1500),
        (20, "0", "bad " * 1500),
        (30, "0", None),
        (-40, "4", "never seen before"),
        (50, "0", "BAD day and the good"),
    ]
]

# This hour falls in New York's DST gap, so converting through the session time zone would shift these timestamps.
START_TIME = datetime(2024, 3, 10, 2, 30)
SENT_TS_MS = 1_710_037_800_000


def _message(**overrides) -> str:
    return json.dumps(
        {
            "id": 1,
            "ts_ms": SENT_TS_MS,
            "text": "good good good",
            "lon": -74,
            "lat": 40.7,
            **overrides,
        }
    )


DELIVERIES = [
    (seq_no, START_TIME + timedelta(seconds=seconds), payload)
    for seq_no, (seconds, payload) in enumerate(
        [
            (5, _message()),
            (
                0.000001,
                _message(text="bad bad bad\r\nbad 🙂", lon=-74.1687, lat=40.9467),
            ),
            (0.000001, _message(text="")),
            (30, _message(id=2, ts_ms=SENT_TS_MS + 29_999)),
            (29.999999, _message(id=2.5, ts_ms=-1, lon=-74.16871)),
            (31, _message(id="3", ts_ms="4", lon="-74")),
            (32, _message(id=None, ts_ms=1.5, lat=None)),
            (33, _message(text=5)),
            (34, _message(text=None)),
            (35, _message(text=["good"])),
            (36, _message()[:-1]),
            (37, _message() + " and more"),
            (38, f"[{_message()}]"),
            (39, ""),
            (40, "{'text': 'single quotes'}"),
            (41, '{"removed": {"text": "nested"}}'),
            (300, f" {_message(id=4)}\n"),
            (300.000001, _message(id=5)),
            (3600, _message()),
        ]
    )
]

PASSENGERS = [
    (1, 1, 1, "Doe, Mrs. J. Q.", "female", 10.0, 1, 5, "AB 1", 80.0, "C85 C87", "C"),
    (2, 1, 1, "Doe,\tMrs.\tAnn", "female", None, 0, 0, "AB 1", 80.0, "c", "C"),
    (3, 0, 1, 'Doe, Mrs. "Bo"', "female", None, 0, 2, "AB 1", 0.0, "", "C"),
    (4, 0, 3, "Roe, Mr. Al", "male", 30.0, 0, 0, "ab 1", 7.25, None, None),
    (5, 0, 3, "Roe, Mr. Ed", "male", 50.0, 2, 0, "7", 7.25, None, "S"),
    (6, 1, 3, "Roe, Mr. Jo", "male", None, 0, 3, "7", None, None, "S"),
    (7, None, 3, "Poe J.Q", "male", None, 0, 0, "7", 7.5, None, "Q"),
    (8, 1, 3, ". Dot", "female", 0.0, 0, 0, "🙂é9", 500.0, None, "S"),
    (9, 0, 3, "Loe, MR. X", "male", 120.0, 0, 0, "", 8.0, None, "S"),
    (-1, 1, 3, "", "Male", 199.0, 0, 0, "", 8.0, None, "S"),
    (10, 0, 2, "Moe, Dr.. Y", "male", 10.5, 9, 0, "X", None, "Z1", "Q"),
    (11, None, 2, "Noe, Dr. Z", "female", 60.0, 0, 1, "X", None, None, None),
]

SCORES = [
    (1, "a", 0, 1, 0.9),
    (1, "a", 0, 1, 0.9),
    (2, "a", 0, 0, 0.9),
    (3, "a", 0, 0, 0.5),
    (4, "a", 0, 1, 0.0),
    (5, "a", 1, 1, 1.0),
    (6, "a", 2, 0, None),
    (1, "A", 0, 1, 0.5),
    (2, "A", 0, 0, 0.5),
    (1, "only nulls", 0, 1, None),
    (1, "one class", 0, 0, 0.2),
]

CSV_FILES = [
    (
        "ratings/a.csv",
        'userId,movieId,rating,timestamp\r\n1,1,4.0,11\r\n1,1,4.0,11\r\n\r\n"1","3","5",20\r\n2,2,5.0,0\r\n8,1,,3\r\n'
        "userId,movieId,rating,timestamp\r\n9,1,3.5\r\n9,1,3.5,1,\r\n"
        "9, 1,3.5,1\r\n9,1,1e1,1\r\n9,1,.5,1\r\n+9,1,3,1\r\n"
        ",1,3,1\r\n9223372036854775808,1,3,1\r\n-9,007,2.5,1",
    ),
    ("ratings/header only.csv", "userId,movieId,rating,timestamp\n"),
    ("ratings/empty.csv", ""),
    ("ratings_old/a.csv", "userId,movieId,rating,timestamp\n5,5,5,5\n"),
    (
        "posts/a.csv",
        '"4","1","d","","me"," a, ""new"" \\ text "\n 04,x,d,,me,\n0,2,d,,me\n\n,,,,,""""\n0,3,d,,me,bad,7',
    ),
    (
        "passengers/train.csv",
        'Name,PassengerId,Survived,Age\n"Doe, Mr. ""J""",1,0,2.5\nRoe,,1,3\nPoe,3,1.0,3\nLoe,4,2147483648,3\n'
        "Name,PassengerId,Survived,Age\n Moe ,5,,\n",
    ),
    (
        "passengers/test.csv",
        "PassengerId,Fare,Cabin,SibSp\n6,7,,-1\n6,7,,-1\n7,x,,0\n8\n",
    ),
]

REPOS = [
    (
        name,
        f"https://code.example/{name}.git",
        description,
        START_TIME + timedelta(microseconds=stars),
        language,
        stars,
    )
    for name, description, language, stars in [
        ("ann/lab", ' commas, "quotes", \\ and\nlines\r\n ', "Jupyter Notebook", 7),
        ("ann/lab", "", "Jupyter Notebook", 9),
        ("#bob/notes", '""', "Jupyter Notebook", 7),
        ("big/course", "ends in a backslash\\", "Jupyter Notebook", 0),
        ("bob/work", "lone\rreturn é🙂", "Jupyter Notebook", 0),
        ("cy/chain", None, "jupyter notebook", 50),
        ("di/none", "x", None, 1),
    ]
]

_FILES = {
    "ann/lab/a.ipynb": notebook(
        "import asyncio, os.path as p,",
        "from a.b import c as d, e  # why",
        "from . import sibling",
        "from x import (y,",
        "    import indented",
        "from nowhere",
        "important = 1",
        "import asyncio",
        "f('Houses.CSV', 'second.txt')",
        'f("houses.csv"); g(1)',
        "f('dir/a.csv'), |piped\\name.json'",
        "f('train.csv')",
        "f('.env')",
        "'" + "x" * 200_000 + "' + 'after_long.dat'",
        markdown="# The Über 2 go_go\n  # indented\n## ÜBER-data\n",
    ),
    "ann/lab/mixedipynb": json.dumps(
        {
            "cells": [
                7,
                None,
                "text",
                ["list"],
                {"cell_type": "raw", "source": ["import raw"]},
                {"cell_type": "code"},
                {"cell_type": "code", "source": {"a": "import no"}},
                {"cell_type": "code", "source": '["import no"]'},
                {
                    "source": ["import os\n", 5, None, "", "import re"],
                    "cell_type": "code",
                },
                {"cell_type": "code", "source": "import requests\r\n\nimport os\n"},
            ]
        }
    ),
    "ann/lab/empty cells.ipynb": '{"cells": []}',
    "ann/lab/cut.ipynb": notebook("import cut")[:-1],
    "ann/lab/tail.ipynb": notebook("import tail") + "}",
    "ann/lab/old.ipynb": '{"worksheets": [{"cells": []}]}',
    "ann/lab/object.ipynb": '{"cells": {"cell_type": "code", "source": "import no"}}',
    "ann/lab/empty.ipynb": "",
    "ann/lab/failed.ipynb": None,
    "ann/lab/README.md": "# One Data\r\ntext\r## Two the\n\n # no\n#",
    "ann/lab/run.cmd": "\n",
    "ann/lab/docs/md": "",
    "ann/lab/gone.md": None,
    "ann/lab/data.csv": "a,b",
    "ann/lab/data.CSV": "é",
    "ann/lab/x/node_modules/y/a.py": "skipped",
    "ann/lab/.ipynb_checkpoints/a.ipynb": notebook("import os"),
    "ann/lab/my_node_modules/__init__.py": "",
    "bob/work/a.ipynb": notebook(
        "import os.path", "from z import c", "f('houses.csv')"
    ),
    **{f"big/course/{n}.ipynb": notebook("import homework") for n in range(100)},
    **{
        f"cy/chain/{n}.ipynb": notebook(f"import link{n // 6}, link{n // 6 + 1}")
        for n in range(48)
    },
    **{f"cy/chain/alone{n}.ipynb": notebook("import loner") for n in range(5)},
}
REPO_FILES = [
    (path, START_TIME, body, "timed out" if body is None else None)
    for path, body in _FILES.items()
]

_RAMP = np.arange(-125, 125) * 250
SAMPLES = {
    "train/dog_1.wav": _RAMP,
    "train/Dog_2.wav": np.array([-32768, 32767]),
    "train/dog-3.wav": np.array([], int),
    "train/cat_4.wav": np.random.default_rng(0).integers(-32768, 32768, 210_000),
    "test/dog_yard_5.wav": -_RAMP[:201],
    "other/dog_6.wav": _RAMP,
}
BROKEN_CLIPS = {
    "train/dog_stereo.wav": wav(_RAMP, channels=2),
    "train/dog_bytes.wav": wav(_RAMP, bits=8),
    "train/dog_cut.wav": wav(_RAMP)[:-1],
    "train/dog_header.wav": wav(_RAMP)[:30],
    "test/cat_empty.wav": b"",
    "test/cat_page.wav": b"<html>not found</html>",
}
CLIPS = [
    *(
        (
            path,
            wav(
                x,
                before=riff_chunk(b"LIST", b"odd"),
                after=riff_chunk(b"note", b"data"),
            ),
        )
        for path, x in SAMPLES.items()
    ),
    *BROKEN_CLIPS.items(),
]

TABLES = {
    "movies": MOVIES,
    "ratings": RATINGS,
    "taste_lists": TASTE_LISTS,
    "labeled_posts": POSTS,
    "stop_words": [("the",), ("and",)],
    "stream_messages": DELIVERIES,
    "passengers": PASSENGERS,
    "experiment_scores": SCORES,
    "csv_files": CSV_FILES,
    "repos": REPOS,
    "repo_files": REPO_FILES,
    "audio_clips": CLIPS,
}
