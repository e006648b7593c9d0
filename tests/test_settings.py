from datetime import date

import pytest

from searoom.settings import DEFAULTS, PairRule, Period, Settings


def test_toml_overrides_only_specified_settings():
    settings = Settings.from_toml("""
        shortlist_size = 5
        [period]
        last_day = 2021-12-02
        [penalties]
        density_tiers = [[10, 1.0]]
        """)
    assert settings.shortlist_size == 5
    assert settings.period.days() == [date(2021, 12, 1), date(2021, 12, 2)]
    assert settings.penalties.density_tiers == ((10, 1.0),)
    assert (settings.pairs, settings.penalties.rescue) == (DEFAULTS.pairs, 150)


def test_rejects_unknown_setting():
    with pytest.raises(ValueError, match="PairRule has no setting max_metres"):
        Settings.from_toml("[pairs]\nmax_metres = 5")


@pytest.mark.parametrize(
    "text",
    ["period = 5", "[period]\nlast_day = '2021-12-02'", "[pairs]\nmax_seconds = 0.5"],
)
def test_rejects_setting_with_wrong_type(text):
    with pytest.raises(ValueError, match="same kind"):
        Settings.from_toml(text)


def test_rejects_max_distance_exceeding_bounding_box():
    with pytest.raises(ValueError, match="at most the 222 m"):
        PairRule(max_distance_m=500)


def test_rejects_period_ending_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        Period(last_day=date(2021, 1, 1))
