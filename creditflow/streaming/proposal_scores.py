"""Risk of every credit proposal as it arrives, so that a card can be stopped before it is issued.

A neural network learns first-payment default from the proposals of past card
holders. It only sees what a proposal itself tells, as a new applicant has no
history. The landed responses are then read as streams: Spark's state store
brings each proposal's listing and variables together, whichever comes first,
and every micro-batch adds the scores of its proposals to a table.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditflow.functions.text import clean_category, postal_prefix
from creditflow.functions.timefmt import parse_service_ts
from creditflow.operators import features as FT
from creditflow.operators import sampling as SM
from creditflow.operators.collections import HOLDER
from creditflow.plans import modelling as MD
from creditflow.plans.applicants import EXTRACT_VARIABLES
from creditflow.sources import responses as R
from creditflow.sources.tables import read_state
from creditflow.streaming.intake_stream import (
    LISTED, failed_items, finish, landed_stream, proposal_changes, response_items, start_all)

KEY, LABEL = MD.KEY, MD.LABEL
CHANGES = ["codigooperacao", *(f"listado_{field.lower()}" for field in LISTED), "codigoloja", *EXTRACT_VARIABLES, "ativa"]
CHANGES_DDL = ", ".join(f"{c} {'boolean' if c == 'ativa' else 'string'}" for c in CHANGES)
SCORES_DDL = "codigooperacao string, instante timestamp, codigoloja string, prob double, epoch bigint"
HIGHEST_INCOME = 1e9

NUMBERS = ["renda", "nascimento", "score", "parcelas"]
TEXTS = ["regiao", "uf", "cartao", "canal"]


def network_inputs(df: DataFrame) -> DataFrame:
    """Adds the inputs of the network, made from the typed proposal variables; none is null.

    Numbers are roughly centred, so that 0 can stand for a missing one, which
    a mark beside it tells."""
    income = F.col("prop_valor_renda_bruta")
    numbers = {
        "renda": F.when(income.isNotNull(), F.log1p(F.greatest(F.lit(0.0), F.least(F.lit(HIGHEST_INCOME), income)))) - 7,
        "nascimento": F.year("prop_data_nascimento_titular") - 1980.0,
        "score": F.col("prop_ns_score") - 500.0,
        "parcelas": F.col("prop_qtd_parcelas") - 6.0,
    }
    texts = {
        "regiao": postal_prefix("prop_cep_residencial", n=2),
        "uf": clean_category("prop_uf_residencial"),
        "cartao": clean_category("prop_tipo_cartao"),
        "canal": clean_category("prop_canal_venda"),
    }
    return df.withColumns({**{name: F.coalesce(value, F.lit(0.0)) for name, value in numbers.items()},
                           **{f"sem_{name}": value.isNull().cast("double") for name, value in numbers.items()},
                           **{name: F.coalesce(value, F.lit("-")) for name, value in texts.items()}})


def fit_network(extract: DataFrame) -> PipelineModel | None:
    """Encoders and network learned from equally many rows of both labels; None if one label is missing.

    `extract` has one row per card holder, with the label and the proposal variables."""
    rows = network_inputs(extract.withColumnRenamed(HOLDER, KEY).select(KEY, LABEL, *EXTRACT_VARIABLES))
    chosen = SM.downsample_majority(rows.select(KEY, LABEL), LABEL, KEY, MD.SEED)
    if chosen.select(LABEL).distinct().count() < 2:
        return None
    training = MD.spread_training_rows(rows.join(chosen.select(KEY), KEY, "left_semi")).cache()
    onehot = FT.fit_one_hot(training, TEXTS)
    numbers = VectorAssembler(inputCols=[*NUMBERS, *(f"sem_{name}" for name in NUMBERS)], outputCol="numeros")
    scaler = StandardScaler(inputCol="numeros", outputCol="escalados", withMean=True).fit(numbers.transform(training))
    joined = VectorAssembler(inputCols=["escalados", *(FT._vec(name) for name in TEXTS)], outputCol="features")
    encoders = PipelineModel(stages=[onehot, numbers, scaler, joined])
    encoded = encoders.transform(training)
    spec = MD.ModelSpec()
    network = MultilayerPerceptronClassifier(labelCol=LABEL, layers=[len(encoded.first()["features"]), *spec.mlp_hidden, 2],
                                             seed=MD.SEED, maxIter=spec.mlp_max_iter).fit(encoded)
    training.unpersist()
    return PipelineModel(stages=[encoders, network])


class ProposalScores:
    """Model, scores and quarantine of one deployment under `state_root`."""

    def __init__(self, spark: SparkSession, state_root: str):
        self.spark = spark
        self.state = state_root.rstrip("/")

    def train(self, extract: DataFrame) -> None:
        """Fit and save the model, unless this deployment has one: a restart goes on with the same scores."""
        if not self.trained().isEmpty():
            return
        model = fit_network(extract)
        path = f"{self.state}/models/{uuid.uuid4().hex}" if model else None
        if model:
            model.save(path)
        self.spark.createDataFrame([(path,)], "model string").write.parquet(f"{self.state}/trained")

    def trained(self) -> DataFrame:
        """Where the finished model lies; no row before it is saved."""
        return read_state(self.spark, f"{self.state}/trained", "model string")

    @cached_property
    def model(self) -> PipelineModel | None:
        """The saved model; None if the training rows lacked a label."""
        path = self.trained().first()["model"]
        return PipelineModel.load(path) if path else None

    def scored(self, proposals: DataFrame) -> DataFrame:
        """Adds `prob` to proposals with their variables as text."""
        typed = proposals.withColumns({column: read(column) for column, read in EXTRACT_VARIABLES.items()})
        if self.model is None:
            return typed.withColumn("prob", F.lit(None).cast("double"))
        return self.model.transform(network_inputs(typed)).withColumn("prob", vector_to_array("probability")[1])

    def process(self, changes: DataFrame, epoch: int) -> None:
        """Add the scores of a micro-batch. Delivered again, it adds equal rows, which `scores` reads as one."""
        (self.scored(changes.where("ativa"))
         .select("codigooperacao", parse_service_ts("listado_instante").alias("instante"), "codigoloja", "prob",
                 F.lit(epoch).cast("bigint").alias("epoch"))
         .write.mode("append").parquet(f"{self.state}/scores"))

    def scores(self) -> DataFrame:
        """Every proposal once, as last known."""
        last = (read_state(self.spark, f"{self.state}/scores", SCORES_DDL).groupBy("codigooperacao")
                .agg(F.max_by(F.struct("instante", "codigoloja", "prob"), "epoch").alias("p")))
        return last.select("codigooperacao", "p.instante", "p.codigoloja", "p.prob")

    def start(self, listing_folder: str, variables_folder: str, checkpoint: str,
              files_per_batch: int = 1, available_now: bool = True) -> list[StreamingQuery]:
        """Start the scoring query and the quarantine of failed responses."""
        listing = landed_stream(self.spark, listing_folder, "propostas_cabecalho", files_per_batch)
        variables = landed_stream(self.spark, variables_folder, "propostas_variaveis", files_per_batch)
        names = (R.STORE_VARIABLE, *(column.upper() for column in EXTRACT_VARIABLES))
        changes = proposal_changes(response_items(listing, variables, names), CHANGES)
        writers = [changes.writeStream.outputMode("update").foreachBatch(self.process).option("checkpointLocation", f"{checkpoint}/scores"),
                   failed_items(listing, variables).writeStream.format("parquet").option("path", f"{self.state}/rejects")
                   .option("checkpointLocation", f"{checkpoint}/rejects")]
        return start_all(self.spark, writers, available_now)

    def run_to_end(self, listing_folder: str, variables_folder: str, checkpoint: str, files_per_batch: int = 1) -> None:
        finish(self.start(listing_folder, variables_folder, checkpoint, files_per_batch))
