"""sparkexpr: bulk RNA-seq analysis as Spark DataFrame jobs.

Every operator is a plain function from DataFrames to a DataFrame.  The
sub-packages are:

* ``sources``   - readers and writers for sheets, count files, FASTQ, SAM,
  GTF, BED12, lookups and exported results;
* ``functions`` - column-expression helpers (CIGAR walking, flags, gene ids)
  and small NumPy numerical helpers used inside Arrow-batched kernels;
* ``operators`` - the analysis steps: sheet checks, count matrices,
  normalization, negative-binomial model fits, testing, exploration,
  enrichment, alignment counting and alignment QC;
* ``plans``     - whole jobs that read a folder of tables and chain the
  operators, one function per job taking ``(spark, data_dir)``;
* ``streaming`` - notes on the (absent) streaming surface.
"""

__all__ = ["operators", "sources", "functions", "plans"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship kernel functions to executors with their tasks, so Python workers
# need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
