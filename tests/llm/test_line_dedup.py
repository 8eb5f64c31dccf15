import random
import re

from tideline.llm.line_dedup import drop_repeated_lines


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def plain(rows):
    seen, short, out = [], set(), {}
    for key, text in sorted(rows):
        lines, gone, run = (text or "").split("\n"), set(), []
        for k, line in enumerate([*lines, None]):
            found = re.findall("[^\x20\x09-\x0d]+", line or "")
            if line is not None and not found:
                continue
            if len(found) >= 6:
                repeats = sure = any(one_edit(found, s) for s in seen)
                seen.append(found)
            else:
                repeats, sure = tuple(found) in short, len(" ".join(found)) >= 30
                short |= {tuple(found)} if found else set()
            if repeats:
                run.append((k, sure))
            else:
                gone |= {k for k, _ in run} if any(s for _, s in run) else set()
                run = []
        out[key] = None if text is None else "\n".join(x for k, x in enumerate(lines) if k not in gone)
    return out


def test_same_lines_as_comparing_all(spark):
    rng = random.Random(11)
    lines = []
    for _ in range(40):
        line = rng.choices(["a", "b", "the", *(f"w{i}" for i in range(30))], k=rng.choice([5, 6, 7, 9, 20]))
        for _ in range(rng.choice([1, 2, 9])):
            line = list(line)
            at, what = rng.randrange(len(line)), rng.randrange(5)
            if what == 0:
                line[at] = "new"
            elif what == 1:
                line.insert(at, rng.choice(line))
            elif what == 2:
                del line[at]
            elif what == 3:
                line.append(line.pop(at))
            lines.append(rng.choice([" ", "  "]).join(line))
    rng.shuffle(lines)
    rows = [(i * 3, "\n".join(rng.choices([*lines, "", " short line", "quite widespread abbreviations everywhere", "brief"], k=rng.randrange(6)))) for i in range(120)]
    rows += [(1000, None), (1001, ""), (1002, "\n\n"), (1003, "a " * 5000), (1004, "b " + "a " * 4999)]
    docs = spark.createDataFrame([(*r, "x", 7) for r in rows], "doc_id long, text string, whole string, n_lines int").repartition(4)
    got = drop_repeated_lines(docs).collect()
    assert {r.doc_id: r.text for r in got} == plain(rows)
    assert all(r.n_lines == (len(t.split("\n")) if t is not None else 0) for r in got for k, t in rows if k == r.doc_id)


def test_repeated_rows_and_null_keys(spark):
    line = "one two three four five six"
    docs = spark.createDataFrame([(1, line), (1, line), (1, "x\n" + line), (2, line + " seven"), (None, line + "\nown")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in drop_repeated_lines(docs).collect())
    assert got == [(0, 0), (1, 1), (1, 1), (1, 1), (2, 1)]
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_short_lines(spark):
    wide, long = "Released under the MIT License.", "one two three four five six"
    texts = [
        f"{wide}\nBy hand.\nThe end.\n{long}\nNotes\n版权所有未经许可不得转载本文内容",
        f"own\n{wide}\nThe own line",
        f"By hand.\n\nThe end.\n{long}\nown too\nNotes",
        "By hand.\nThe end.",
        "版权所有未经许可不得转载本文内容\n本文",
        "本文",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in drop_repeated_lines(docs).orderBy("doc_id").collect()]
    assert got == [texts[0], "own\nThe own line", "\nown too\nNotes", texts[3], "本文", "本文"]
