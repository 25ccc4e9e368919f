"""Made-up vectors with labels: ties, copies, and rows that must take no part."""

import random

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def rows(n: int, width: int, seed: int) -> list[tuple]:
    draw = random.Random(seed)
    good = [(i, [draw.choice((-1, 1)) * draw.randrange(64) / 64 for _ in range(width)], draw.choice((0, 1, 2)), "extra") for i in range(n)]
    common = good[0][1]  # a third of all rows hold the same vector
    return [(i, common if i % 3 == 0 else v, label, extra) for i, v, label, extra in good]


def unusable(width: int) -> list[tuple]:
    return [(9001, None, 1, "x"), (9002, [], 1, "x"), (9003, [None] * width, 1, "x"), (9004, [float("nan")] * width, 0, "x"), (9005, [float("inf")] * width, 0, "x"), (None, [0.5] * width, 1, "x")]
