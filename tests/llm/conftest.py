import pytest

from tallyhouse.llm.core import set_groups
from tallyhouse.llm.core.blocks import BLOCK_BYTES_CONF
from tests.support import settings


@pytest.fixture
def small_blocks(spark):
    """Lower the block size so that a few kilobytes of input exercise the cross-block logic."""
    with settings(spark, {BLOCK_BYTES_CONF: 6000}):
        yield


@pytest.fixture
def crowded_groups(monkeypatch):
    """Lower the hot-key thresholds, and record the number of groups and group pairs per pass."""
    pass_counts = []
    original_meetings = set_groups._meetings

    def spy_meetings(groups, *args):
        group_pairs = original_meetings(groups, *args)
        pass_counts.append((groups.count(), group_pairs.count()))
        return group_pairs

    monkeypatch.setattr(set_groups, "GROUP_SETS", 4)
    monkeypatch.setattr(set_groups, "CROWDED_GROUPS", 2)
    monkeypatch.setattr(set_groups, "_meetings", spy_meetings)
    return pass_counts
