"""Build training tables from the history panel: prune, impute, compute shares, scale and select."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from regiocast.features.imputation import CentreImputer
from regiocast.features.scaling import SHARE_PREFIX, RangeScaler, Shares, Standardizer
from regiocast.features.selection import SparseColumnFilter
from regiocast.features.stage import apply_stages
from regiocast.models.trained import Preprocessor
from regiocast.operators.columns import (
    MissingColumnsError,
    columns_of_type,
    select_columns,
    require_columns,
)
from regiocast.operators.fill import FillRule, fill_gaps, repartition_by_entity
from regiocast.operators.profile import MAX_MISSING_SHARE
from regiocast.panel import Panel
from regiocast.plans import stages
from regiocast.plans.history import assemble_history
from regiocast.runtime import run_concurrently, materialize
from regiocast.sources.store import RunStore, Snapshot, get_or_create_store
from regiocast.vocabulary import ASSEMBLED_PANEL, CARE_LABEL, CARE_TARGETS, INHABITANTS


@dataclass(frozen=True)
class FeatureRecipe:
    """Configuration for deriving features from the history panel.

    Attributes:
        shares: maps each denominator column to its numerator columns; all must be usable.
        scaled: the measures or shares to scale; unusable ones are skipped. None means all usable
            measures.
        selected: the output features, in order. None means the scaled columns, then the shares.
        max_missing: a measure is unusable if its fraction of missing values exceeds this threshold.
        fill: the rule for filling gaps within each municipality's time series.
        imputation: the imputation strategy for values still missing after gap filling.
        standardize: use z-score standardization instead of min-max scaling to [0, 1].
        constant: scaled measures and numerators held constant in forecast years. The others are
            projected in proportion to the inhabitant count, unless they have their own forecast.
    """

    shares: Mapping[str, Sequence[str]] = field(default_factory=dict)
    scaled: Sequence[str] | None = ()
    selected: Sequence[str] | None = None
    max_missing: float = MAX_MISSING_SHARE
    fill: FillRule = FillRule()
    imputation: str = "mean"
    standardize: bool = False
    constant: Sequence[str] = ()

    @classmethod
    def of(cls, preprocessor: Preprocessor) -> FeatureRecipe:
        """Reconstruct the recipe from a fitted or reloaded preprocessor."""
        if preprocessor.recipe is None:
            raise ValueError("This model was saved without its recipe; train it again")
        return cls(
            **preprocessor.recipe | {"fill": FillRule(**preprocessor.recipe["fill"])}
        )

    def without(self, label: str) -> FeatureRecipe:
        """Return a copy without features derived from ``label``, as numerator or denominator."""
        shares = {
            denominator: tuple(
                numerator for numerator in numerators if numerator != label
            )
            for denominator, numerators in self.shares.items()
            if denominator != label and set(numerators) != {label}
        }
        excluded = {label, *self.share_names} - set(FeatureRecipe(shares).share_names)

        def drop_excluded(names: Sequence[str] | None) -> tuple[str, ...] | None:
            return (
                None
                if names is None
                else tuple(name for name in names if name not in excluded)
            )

        scaled = drop_excluded(self.scaled)
        selected = drop_excluded(self.selected)
        pruned = replace(self, shares=shares, scaled=scaled, selected=selected)
        if (self.selected and not pruned.selected) or pruned.wanted == []:
            raise ValueError(
                f"The recipe has no feature that is not made from the label {label}"
            )
        return pruned

    def moving(self, inputs: Sequence[str]) -> list[str]:
        """Return the ``inputs`` that are scaled or are share numerators, excluding constant ones."""
        numerators = [name for names in self.shares.values() for name in names]
        proportional_cols = {
            *numerators,
            *(inputs if self.scaled is None else self.scaled),
        } - {*self.constant}
        return [name for name in inputs if name in proportional_cols]

    @property
    def share_names(self) -> list[str]:
        return [
            SHARE_PREFIX + numerator
            for numerators in self.shares.values()
            for numerator in numerators
        ]

    @property
    def required(self) -> list[str]:
        """The measures required to compute the features."""
        numerators = [name for names in self.shares.values() for name in names]
        non_share_cols = [
            name for name in self.selected or () if name not in self.share_names
        ]
        return list(dict.fromkeys([*self.shares, *numerators, *non_share_cols]))

    @property
    def wanted(self) -> list[str] | None:
        """The required and optional measures, or None to request all measures."""
        return None if self.scaled is None else [*self.required, *self.scaled]


# The nine share features used to forecast care use.
DEFAULT_RECIPE = FeatureRecipe(
    shares={
        INHABITANTS: (
            "ongehuwd",
            "alleenstaande_mannen",
            "ouder_in_eenouderhuishouden_vrouwen",
        ),
        "huishoudenstotaal": ("huishoudensmetkinderen", "huishoudenszonderkinderen"),
        "poptotalebevolking": (
            "poparbeidsongeschiktheidtotaal",
            "poptotaleoppervlakte",
            "popafstandtothuisartsenpraktijk",
            "popbevolkingsdichtheid",
        ),
    },
    selected=(
        "relative_huishoudensmetkinderen",
        "relative_poparbeidsongeschiktheidtotaal",
        "relative_ongehuwd",
        "relative_poptotaleoppervlakte",
        "relative_huishoudenszonderkinderen",
        "relative_ouder_in_eenouderhuishouden_vrouwen",
        "relative_alleenstaande_mannen",
        "relative_popafstandtothuisartsenpraktijk",
        "relative_popbevolkingsdichtheid",
    ),
    constant=(
        "poptotaleoppervlakte",
        "popafstandtothuisartsenpraktijk",
        "popbevolkingsdichtheid",
    ),
)


@dataclass(frozen=True)
class PreparedPanel:
    """A training table of keys, targets and features, with its fitted preprocessor."""

    recipe: FeatureRecipe
    table: DataFrame
    preparation: Preprocessor
    panel: Panel


def prepare_training_panels(
    history: DataFrame,
    recipes: Sequence[FeatureRecipe],
    panel: Panel = ASSEMBLED_PANEL,
    label: str = CARE_LABEL,
) -> list[PreparedPanel]:
    """Build a training table for each recipe, using any measure as the ``label``.

    The label and targets pass through without imputation and are never used to derive features.
    Recipes with the same ``fill`` rule share one interpolation pass over only the columns in use.
    """
    if label in panel.keys or label not in columns_of_type(history, NumericType):
        raise MissingColumnsError(
            f"The label {label} is not a measure of the history panel"
        )
    spark = history.sparkSession
    passthrough_cols = list(dict.fromkeys([*panel.keys, *CARE_TARGETS, label]))
    if label not in CARE_TARGETS:
        recipes = [recipe.without(label) for recipe in recipes]
    checks = [
        partial(_get_usable_input_columns, history, recipe, passthrough_cols)
        for recipe in recipes
    ]
    inputs_per_recipe = run_concurrently(spark, checks)
    used_cols = [
        name
        for name in history.columns
        if any(name in input_cols for input_cols in inputs_per_recipe)
    ]
    partitioned_df = repartition_by_entity(
        select_columns(history, [*passthrough_cols, *used_cols]), panel
    )
    filled_by_rule = {
        fill_rule: materialize(
            fill_gaps(partitioned_df, panel, dict.fromkeys(used_cols, fill_rule))
        )
        for fill_rule in {recipe.fill for recipe in recipes}
    }

    def prepare_panel(
        recipe: FeatureRecipe, input_cols: Sequence[str]
    ) -> PreparedPanel:
        input_df = select_columns(
            filled_by_rule[recipe.fill], [*passthrough_cols, *input_cols]
        )
        preprocessor = fit_preprocessor(input_df, recipe, input_cols)
        training_df = select_columns(
            preprocessor.transform(input_df),
            [*passthrough_cols, *preprocessor.features],
        )
        return PreparedPanel(recipe, training_df, preprocessor, panel)

    return run_concurrently(
        spark,
        [partial(prepare_panel, *args) for args in zip(recipes, inputs_per_recipe)],
    )


def fit_preprocessor(
    df: DataFrame, recipe: FeatureRecipe, input_cols: Sequence[str]
) -> Preprocessor:
    """Fit the recipe's imputation and scaling steps on the interpolated ``input_cols`` of ``df``."""
    steps = [
        CentreImputer(input_cols, recipe.imputation).fit(df),
        Shares(recipe.shares),
    ]
    requested_cols = input_cols if recipe.scaled is None else recipe.scaled
    scaled_cols = [
        name for name in requested_cols if name in (*input_cols, *recipe.share_names)
    ]
    scaler = (
        Standardizer(scaled_cols) if recipe.standardize else RangeScaler(scaled_cols)
    )
    features = list(
        recipe.selected or dict.fromkeys([*scaled_cols, *recipe.share_names])
    )
    steps.append(scaler.fit(apply_stages(steps, df)))
    return Preprocessor(input_cols, features, steps, asdict(recipe))


def impute_targets(history: DataFrame, panel: Panel = ASSEMBLED_PANEL) -> DataFrame:
    """Interpolate and mean-impute the targets so rows with suppressed values can be trained on.

    The imputed labels leak data across the train/test split, making all error metrics optimistic.
    """
    interpolated_df = fill_gaps(history, panel, dict.fromkeys(CARE_TARGETS, FillRule()))
    return CentreImputer(CARE_TARGETS).fit(interpolated_df).transform(interpolated_df)


def history_for(
    spark: SparkSession, data_dir: str, recipe: FeatureRecipe, label: str = CARE_LABEL
) -> Snapshot:
    """Return an unsaved snapshot of the history columns needed for training and forecasting."""
    columns = None if recipe.wanted is None else [INHABITANTS, label, *recipe.wanted]
    return Snapshot.unsaved(stages.HISTORY, assemble_history(spark, data_dir, columns))


def prepare_features(
    spark: SparkSession,
    data_dir: str,
    store: RunStore | None = None,
    recipe: FeatureRecipe = DEFAULT_RECIPE,
) -> DataFrame:
    """Save the municipal training table and the fitted preprocessor needed for scoring."""
    store = get_or_create_store(spark, store)
    history = history_for(spark, data_dir, recipe)
    [prepared] = prepare_training_panels(history.table, [recipe])
    store.save_model(stages.PREPARATION, prepared.preparation)
    return store.save(stages.PREPARED, prepared.table, recipe, [history]).table


def _get_usable_input_columns(
    history: DataFrame, recipe: FeatureRecipe, carried: Sequence[str]
) -> list[str]:
    require_columns(history, [*carried, *recipe.required], "The history panel")
    requested_cols = history.columns if recipe.wanted is None else recipe.wanted
    selected_df = select_columns(
        history,
        [name for name in history.columns if name in (*carried, *requested_cols)],
    )
    retained_cols = (
        SparseColumnFilter(carried, recipe.max_missing).fit(selected_df).columns
    )
    usable_cols = [name for name in retained_cols if name not in carried]
    unusable_cols = [name for name in recipe.required if name not in usable_cols]
    if unusable_cols:
        raise MissingColumnsError(
            f"The recipe needs columns that are too sparse or not measures: {', '.join(unusable_cols)}"
        )
    return usable_cols
