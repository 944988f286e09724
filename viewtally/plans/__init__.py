"""Work planning: find hours that are requested, pending a load or report, or inconsistent."""
