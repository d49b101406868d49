SELECT theme, id, bbox.xmin, bbox.ymin, bbox.xmax, bbox.ymax FROM $features WHERE $in_region
