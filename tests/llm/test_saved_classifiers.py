import pytest

from groundstop.errors import MissingInputError
from groundstop.llm.quality import Rule, RuleEnsemble
from groundstop.llm.toxicity import ToxicityModel

SHORT_UPPERCASE_RULE = Rule((("n_words", "<=", 9.5), ("upper_share", ">", 1 / 3)))


@pytest.mark.parametrize(
    "model",
    [
        RuleEnsemble(0.25, ((SHORT_UPPERCASE_RULE, -2.5),)),
        RuleEnsemble(0.0),
        ToxicityModel(harmless=("idiom",)),
    ],
    ids=["rules", "no rules", "toxicity"],
)
def test_classifier_save_load_round_trip(spark, tmp_path, model):
    path = f"{tmp_path}/model.json"
    with pytest.raises(MissingInputError):
        model.load(spark, path)
    model.save(spark, path)
    assert model.load(spark, path) == model
