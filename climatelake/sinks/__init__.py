"""Writers: layer datasets, catalog tables, stream sinks, warehouse export, publishing."""
