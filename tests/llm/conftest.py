from pyspark import cloudpickle

import orderlens

# The tests' Python workers may not have the library on their path.
cloudpickle.register_pickle_by_value(orderlens)
