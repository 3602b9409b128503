"""Runnable jobs and reports over a landing folder.

Every public function here takes a SparkSession and the folder holding the
landing feeds, builds the plan with the operators, and returns a DataFrame.
Jobs that write take the lake folder as an argument; without one they write
under the session's shared checkpoint folder.
"""
