"""quizlens: Spark-native analytics for logs of learners answering multiple-choice questions.

The package cleans and profiles answer logs, computes the tables behind exploratory
charts, infers answer keys by majority vote, scores and classifies question
difficulty, and trains and evaluates MLlib models that predict it.  Every operator
takes and returns a ``DataFrame`` and stays inside Spark's optimiser.
"""

__version__ = "0.1.0"
