"""Short benchmark items, names in any alphabet, program code and long texts. All rows are made up for the tests."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from spreadbook.llm import decontamination, lines, surrogates, tokens
from spreadbook.sources.storage import shared_folder


def test_short_items_are_found_as_whole_words():
    benchmark = decontamination.Benchmark([(1, "什么是光合作用"), (2, "Why, 7?"), (3, "什么"), (4, "7")])
    found = lambda text: sorted((x["item_id"], text[x["start"] : x["end"]]) for x in benchmark.find(text))
    assert found("请问什么是光合作用呢?") == [(1, "什么是光合作用"), (3, "什么")]
    assert found("and why 7 times") == [(2, "why 7"), (4, "7")]
    assert found("whys 7, why 77, any why7s") == [(4, "7")]
    assert found("") == found("!") == benchmark.find(None) == []


def fewest_edits(item: str, text: str) -> int:
    """The fewest edits between the item and any part of the text, over the whole table of prefixes."""
    costs = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        before, costs = costs, [i]
        for j, b in enumerate(text, 1):
            costs.append(min(before[j - 1] + (a != b), before[j] + 1, costs[-1] + 1))
    return min(costs)


def test_passages_match_a_comparison_of_everything():
    rng = random.Random(11)
    letters = lambda n: "".join(rng.choices("abcdefgh", k=n))
    items = [letters(n) for n in (10, 19, 20, 39, 40, 60, 85)]
    benchmark = decontamination.Benchmark(list(enumerate(items)))
    n_found = 0
    for _ in range(25):
        for own in items:
            changed = list(own)
            for _ in range(rng.randint(0, len(own) // 20 + 1)):
                changed[rng.randrange(len(changed))] = rng.choice(["", "x", "xy"])
            text = letters(rng.randint(0, 30)) + "".join(changed) + letters(rng.randint(0, 30))
            wanted = {i for i, item in enumerate(items) if fewest_edits(item, text) <= len(item) // 20}
            assert {x["item_id"] for x in benchmark.find(text)} == wanted
            n_found += len(wanted)
    assert 50 < n_found < 175


def test_no_name_stays_readable_in_any_alphabet(spark):
    shared_folder(spark)
    names = ["Παπαδόπουλος", "Łęcki", "Йовчев", "Čapek", "Ördek", "Սարգսյան"]
    rows = spark.createDataFrame([(i, f"Mr {x}") for i, x in enumerate(names)], "doc_id long, text string")
    made = [x.text.removeprefix("Mr ") for x in surrogates.pseudonymize(rows, "secret").orderBy("doc_id").collect()]
    for name, new in zip(names, made, strict=True):
        assert sum(a == b for a, b in zip(name[:-1], new)) <= len(name) // 3 and new[-1] == name[-1]
    assert re.fullmatch("[Α-Ω][ά-ώ]{11}", made[0]) and re.fullmatch("[А-Я][а-я]{5}", made[2])


def test_program_code_keeps_its_lines(spark):
    shared_folder(spark)
    rng = random.Random(12)
    name = lambda: "".join(rng.choices("abcdefghijklmnop", k=8))
    body = lambda: "\n".join(f"  {name()} = {name()}({name()}, {name()});" for _ in range(12))
    rows = [(i, "code", f"// All rights reserved\nint main() {{\n{body()}\n  return 0;\n}}\n---") for i in range(60)]
    pages = spark.createDataFrame(rows, "doc_id long, source string, text string")
    out = {x.doc_id: x.text for x in lines.drop_boilerplate(pages).collect()}
    assert out == {i: text.removeprefix("// All rights reserved\n") for i, _, text in rows}


def test_batches_are_cut_by_size():
    batch = pa.record_batch([pa.array(["x" * 120_000] * 500)], ["text"])
    cut = list(tokens.small_batches([batch, batch.slice(0, 0)]))
    assert sum(x.num_rows for x in cut) == 500 and max(x.nbytes for x in cut) <= tokens.BATCH_BYTES
    assert [x.num_rows for x in tokens.small_batches([pa.record_batch([pa.array(["x"] * 1200)], ["text"])])] == [500, 500, 200]
