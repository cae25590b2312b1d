"""Jobs that clean each dataset and integrate terraces with licences."""
