"""Tests that jointly fitted cross-fitting encoders match encoders fitted one fold at a time."""

from __future__ import annotations

from tillmark.models.inputs import NUMERIC_INPUTS, InputEncoder, fit_fold_encoders


def test_jointly_fitted_encoders_do_not_leak_held_out_fold(spark):
    single_fold_col, *other_cols = NUMERIC_INPUTS
    folds_df = spark.range(301).selectExpr(
        "int(id % 3) as fold",
        "case when id = 0 then 'Malta' when id % 7 > 0 then 'Spain' end as country_name",
        f"if(id % 3 = 0, id, null) as {single_fold_col}",
        *(
            f"nullif(id * id % {13 * i + 2}, 4) / 4 as {name}"
            for i, name in enumerate(other_cols)
        ),
    )
    for fold, encoder in enumerate(fit_fold_encoders(folds_df, 3)):
        expected = InputEncoder().fit(folds_df.where(f"fold != {fold}"))
        assert all(
            encoder[name] == expected[name] for name in ("medians", "cuts", "countries")
        )
        assert ("Malta" in encoder.countries) == bool(encoder["cuts"][0]) == (fold > 0)
