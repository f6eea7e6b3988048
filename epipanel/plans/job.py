"""Shared path validation and scratch cleanup for jobs that write output."""

import inspect
from collections.abc import Callable
from functools import wraps

from epipanel.sources.scratch import releasing_scratch
from epipanel.sources.tables import require_no_path_overlap


def writes_to(output_param: str) -> Callable[[Callable], Callable]:
    """Decorate a job whose output path is passed in the parameter named by ``output_param``.

    All other arguments whose names end in ``path`` are treated as inputs. The job fails before it
    starts if the output path overlaps an input. Its scratch tables are deleted when it ends.
    """

    def decorator(job: Callable) -> Callable:
        @wraps(job)
        def wrapper(*args, **kwargs):
            bound_args = inspect.signature(job).bind(*args, **kwargs).arguments
            spark = bound_args["spark"]
            output_path = bound_args.pop(output_param)
            input_paths = [
                value for name, value in bound_args.items() if name.endswith("path")
            ]
            require_no_path_overlap(spark, output_path, input_paths)
            with releasing_scratch(spark):
                return job(*args, **kwargs)

        return wrapper

    return decorator
