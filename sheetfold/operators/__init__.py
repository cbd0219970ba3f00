"""DataFrame -> DataFrame operators of the fuel-sales load and its reports."""
