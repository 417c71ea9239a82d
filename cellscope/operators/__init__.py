"""DataFrame operators: labels, images, profiling, preparation, evaluation, logs and trials."""
