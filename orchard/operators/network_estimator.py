"""The feed-forward network as a ``pyspark.ml`` estimator and model.

:class:`NeuralNetwork` can be a stage of a ``Pipeline``, be copied with other parameters for a
search, and be saved and loaded, as can its model. With ``scaled``, features and label are
brought to [0, 1] by the training rows' ranges, which are saved with the model, and
predictions come in the label's own units. A column that is constant in training becomes 0.5.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.functions.vectors import lit_array
from orchard.operators import neural as NN
from orchard.operators import nn_training as T
from orchard.operators.prepare import column_ranges


def _param(name: str, doc: str, converter) -> Param:
    return Param(Params._dummy(), name, doc, typeConverter=converter)


class _NetworkParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed):
    layers = _param("layers", "units of every layer, inputs first", TypeConverters.toListInt)
    activation = _param("activation", "of hidden units: sigm or tanh_opt", TypeConverters.toString)
    output = _param("output", "of the last layer: sigm or linear", TypeConverters.toString)
    step = _param("step", "learning rate of the first epoch", TypeConverters.toFloat)
    stepDecay = _param("stepDecay", "factor of the learning rate after each epoch", TypeConverters.toFloat)
    momentum = _param("momentum", "share of the last step that is repeated", TypeConverters.toFloat)
    reg = _param("reg", "L2 penalty on all weights but the biases", TypeConverters.toFloat)
    sparsityPenalty = _param("sparsityPenalty", "weight of the sparsity penalty", TypeConverters.toFloat)
    sparsityTarget = _param("sparsityTarget", "mean activation that the penalty aims at", TypeConverters.toFloat)
    inputMask = _param("inputMask", "share of inputs set to zero in training", TypeConverters.toFloat)
    dropout = _param("dropout", "share of hidden units left out in training", TypeConverters.toFloat)
    batchSize = _param("batchSize", "rows in a mini-batch", TypeConverters.toInt)
    epochs = _param("epochs", "passes over the rows", TypeConverters.toInt)
    keyCols = _param("keyCols", "columns that identify a row, for repeatable batches", TypeConverters.toListString)
    scaled = _param("scaled", "scale features and label to [0, 1]", TypeConverters.toBoolean)

    def __init__(self):
        super().__init__()
        self._setDefault(
            activation="sigm", output="linear", step=2.0, stepDecay=1.0, momentum=0.5, reg=0.0, sparsityPenalty=0.0,
            sparsityTarget=0.05, inputMask=0.0, dropout=0.0, batchSize=100, epochs=10, seed=1,
            keyCols=["file", "line_no"], scaled=False,
        )

    def setParams(self, **params):
        """Set any of the parameters by name."""
        return self._set(**params)

    def _features(self, rows: DataFrame) -> Column:
        """The features as ``array<double>``; vectors are unpacked."""
        name = self.getFeaturesCol()
        return F.col(name) if rows.schema[name].dataType.typeName() == "array" else vector_to_array(name)


class NeuralNetwork(Estimator, _NetworkParams, DefaultParamsReadable, DefaultParamsWritable):
    """Trains by mini-batch descent; see :mod:`orchard.operators.nn_training`."""

    def __init__(self, **params):
        super().__init__()
        self.setParams(**params)

    def _fit(self, dataset: DataFrame) -> NeuralNetworkModel:
        value = self.getOrDefault
        layers, keys = value("layers"), value("keyCols")
        config = T.TrainConfig(
            layers=layers, activation=value("activation"), output=value("output"), step=value("step"),
            step_decay=value("stepDecay"), momentum=value("momentum"), reg=value("reg"),
            sparsity_penalty=value("sparsityPenalty"), sparsity_target=value("sparsityTarget"),
            input_mask=value("inputMask"), dropout=value("dropout"), batch_size=value("batchSize"),
            epochs=value("epochs"), seed=value("seed"),
        )
        rows = dataset.select(*keys, F.col(self.getLabelCol()).alias("label"), self._features(dataset).alias("features"))
        ranges = None
        if value("scaled"):
            found = column_ranges(rows, layers[0])
            ranges = [[float(found[f"{end}_{c}"]) for c in ("l", *range(layers[0]))] for end in ("lo", "hi")]
            rows = rows.select(*keys, _scaled(F.col("label"), ranges[0][0], ranges[1][0]).alias("label"),
                               _scaled_features(F.col("features"), ranges).alias("features"))
        trained = T.train(rows, config, keys=tuple(keys))
        return self._copyValues(NeuralNetworkModel(trained.network, ranges, trained.losses))


def _scaled(value: Column, low: Column | float, high: Column | float) -> Column:
    low, high = (v if isinstance(v, Column) else F.lit(v) for v in (low, high))
    return F.when(high == low, F.lit(0.5)).otherwise((value - low) / (high - low))


def _scaled_features(features: Column, ranges: list[list[float]]) -> Column:
    ends = F.arrays_zip(lit_array(ranges[0][1:]).alias("low"), lit_array(ranges[1][1:]).alias("high"))
    return F.zip_with(features, ends, lambda value, end: _scaled(value, end["low"], end["high"]))


class NeuralNetworkModel(Model, _NetworkParams, MLReadable, MLWritable):
    """Adds the prediction: a number, or an array if the network has several outputs.

    ``losses`` holds the epochs' training losses; it is not saved with the model.
    """

    def __init__(self, network: NN.Network | None = None, ranges: list[list[float]] | None = None, losses=()):
        super().__init__()
        self.network, self.ranges, self.losses = network, ranges, list(losses)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = self._features(dataset)
        if self.ranges:
            features = _scaled_features(features, self.ranges)
        outputs = NN.forward(self.network, features)[-1]
        if self.ranges:
            low, high = self.ranges[0][0], self.ranges[1][0]
            outputs = F.transform(outputs, lambda value: F.lit(low) + value * F.lit(high - low))
        prediction = outputs[0] if self.network.units[-1] == 1 else outputs
        return dataset.withColumn(self.getPredictionCol(), prediction)

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, model: NeuralNetworkModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, {"ranges": self.model.ranges})
        T.save_network(self.sparkSession, self.model.network, f"{path}/network")


class _ModelReader(MLReader):
    def load(self, path: str) -> NeuralNetworkModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = NeuralNetworkModel(T.load_network(self.sparkSession, f"{path}/network"), metadata["ranges"])
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
