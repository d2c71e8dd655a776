"""Jobs over the credit tables: each public function takes ``(spark, data_dir)`` and returns a
DataFrame, composing the operators into one declarative Spark plan."""
