"""The catalogue spec, the full refresh, and the jobs that publish or report on its tables."""
