import random
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patchmine.functions.code import line_edits
from patchmine.functions.line_matching import match_common_lines
from tests.helpers import create_df, rows


@given(st.text("abc", max_size=20), st.text("abcd", max_size=20))
@settings(database=None, deadline=None, max_examples=300)
def test_matched_lines_form_longest_common_subsequence(old, new):
    lcs_row = [0] * (len(new) + 1)
    for old_line in old:
        prev_row, lcs_row = lcs_row, [0]
        for j, new_line in enumerate(new):
            lcs_row.append(
                prev_row[j] + 1
                if old_line == new_line
                else max(prev_row[j + 1], lcs_row[-1])
            )
    pairs = list(match_common_lines(old, new))
    assert len(pairs) == lcs_row[-1] and all(
        old[old_pos] == new[new_pos] for old_pos, new_pos in pairs
    )
    assert all(
        earlier[0] < later[0] and earlier[1] < later[1]
        for earlier, later in pairwise(pairs)
    )


@pytest.mark.parametrize("length", [199, 200, 30_000])
def test_line_edits_are_independent_of_repeated_line_count(spark, length):
    old = random.Random(0).choices(["}\n", "\n", "break;\n"], k=length)
    new, edit_positions = list(old), (5, length - 5)
    for pos in edit_positions:
        old[pos], new[pos] = "gets(s);\n", "fgets(s, n, f);\n"
    hunk_df = create_df(
        spark, "before string, after string", [("".join(old), "".join(new))]
    )
    ((edits,),) = rows(hunk_df.select(line_edits("before", "after")))
    assert edits == [
        {"line_pos": pos, "old": "gets(s);\n", "new": "fgets(s, n, f);"}
        for pos in edit_positions
    ]
