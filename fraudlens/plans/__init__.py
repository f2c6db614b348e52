"""Jobs over a data folder or input folder, their command lines and reference SQL."""
